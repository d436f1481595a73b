-- (city, timestamp) pairs stored more than once, their distinct versions and newest id.
WITH v AS (
    SELECT city, timestamp, count(*) AS c, max(_id) AS newest
    FROM aqi_features
    GROUP BY city, timestamp, aqi, pm2_5, pm10, temperature, humidity, hour, day, month, day_of_week,
             is_weekend, aqi_change, aqi_3h_avg, aqi_12h_avg, pm_ratio, temp_band
)
SELECT city, timestamp, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions, max(newest) AS newest_id
FROM v GROUP BY city, timestamp HAVING sum(c) > 1

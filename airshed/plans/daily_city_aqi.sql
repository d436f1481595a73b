-- Per city and date: distinct readings, mean and max index, mean particles (NaN as missing).
WITH u AS (
    SELECT reading_id, city, timestamp, aqi,
           CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5,
           CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10
    FROM air_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id) = 1
)
SELECT city, CAST(timestamp AS DATE) AS date, count(*) AS n_readings, avg(aqi) AS mean_aqi,
       max(aqi) AS max_aqi, avg(pm2_5) AS mean_pm2_5, avg(pm10) AS mean_pm10
FROM u GROUP BY city, CAST(timestamp AS DATE)

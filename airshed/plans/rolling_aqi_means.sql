-- Per city, mean index over the last 3 and the last 12 readings.
WITH a AS (SELECT reading_id, city, timestamp, CAST(coalesce(aqi, 0) AS BIGINT) AS aqi FROM air_readings)
SELECT reading_id, city, timestamp, aqi,
       avg(aqi) OVER (s ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS aqi_3h_avg,
       avg(aqi) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS aqi_12h_avg
FROM a
WINDOW s AS (PARTITION BY city ORDER BY timestamp, reading_id)

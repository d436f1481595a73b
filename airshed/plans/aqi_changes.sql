-- Per city, index change from the previous reading in (timestamp, reading_id) order.
WITH a AS (SELECT reading_id, city, timestamp, CAST(coalesce(aqi, 0) AS BIGINT) AS aqi FROM air_readings)
SELECT reading_id, city, timestamp, aqi,
       CAST(coalesce(aqi - lag(aqi) OVER (PARTITION BY city ORDER BY timestamp, reading_id), 0) AS DOUBLE) AS aqi_change
FROM a

-- Zero-filled pollution measures truncated toward zero, and their ratio.
WITH c AS (
    SELECT reading_id, city, timestamp,
           CAST(coalesce(aqi, 0) AS BIGINT) AS aqi,
           CAST(trunc(coalesce(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END, 0)) AS BIGINT) AS pm2_5,
           CAST(trunc(coalesce(CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END, 0)) AS BIGINT) AS pm10
    FROM air_readings
)
SELECT reading_id, city, timestamp, aqi, pm2_5, pm10, pm2_5 / (pm10 + 0.001) AS pm_ratio FROM c

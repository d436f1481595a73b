-- Truncated temperature of each weather reading and its band.
WITH t AS (
    SELECT reading_id, city, timestamp,
           CAST(trunc(coalesce(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END, 0)) AS BIGINT) AS temperature
    FROM weather_readings
)
SELECT reading_id, city, timestamp, temperature,
       CASE WHEN temperature > -50 AND temperature <= 0 THEN 'cold'
            WHEN temperature > 0 AND temperature <= 15 THEN 'cool'
            WHEN temperature > 15 AND temperature <= 25 THEN 'mild'
            WHEN temperature > 25 AND temperature <= 35 THEN 'warm'
            WHEN temperature > 35 AND temperature <= 60 THEN 'hot'
            ELSE 'nan' END AS temp_band
FROM t

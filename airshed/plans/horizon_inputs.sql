-- Per city, 72 hourly inputs after the latest stored row, measures held constant.
WITH seed AS (
    SELECT city, timestamp, pm2_5, pm10, temperature, humidity FROM aqi_features
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY timestamp DESC, _id DESC) = 1
), g AS (
    SELECT city, CAST(step AS INTEGER) AS step, timestamp + step * INTERVAL 1 HOUR AS target_time,
           pm2_5, pm10, temperature, humidity
    FROM seed, generate_series(1, 72) s(step)
)
SELECT city, step, target_time, CAST(target_time AS DATE) AS date,
       CAST(hour(target_time) AS INTEGER) AS hour,
       CAST(isodow(target_time) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(target_time) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       pm2_5, pm10, temperature, humidity
FROM g

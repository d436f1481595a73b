-- Feature rows: nearest weather, zero-filled and truncated measures, calendar
-- parts, per-city trends in (timestamp, reading_id) order, ratio and band.
WITH w AS (
    SELECT reading_id, city, timestamp,
           CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
           CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity
    FROM weather_readings
), a AS (
    SELECT row_number() OVER () AS lid, reading_id, city, timestamp, aqi, pm2_5, pm10
    FROM air_readings
), back AS (
    SELECT a.lid, w.timestamp AS wts, w.temperature AS wt, w.humidity AS wh
    FROM a JOIN w ON a.city = w.city AND w.timestamp <= a.timestamp
    QUALIFY row_number() OVER (PARTITION BY a.lid ORDER BY w.timestamp DESC, w.reading_id DESC) = 1
), fwd AS (
    SELECT a.lid, w.timestamp AS wts, w.temperature AS wt, w.humidity AS wh
    FROM a JOIN w ON a.city = w.city AND w.timestamp > a.timestamp
    QUALIFY row_number() OVER (PARTITION BY a.lid ORDER BY w.timestamp ASC, w.reading_id ASC) = 1
), joined AS (
    SELECT a.reading_id, a.city, a.timestamp, a.aqi, a.pm2_5, a.pm10,
           CASE WHEN b.lid IS NULL THEN f.wt
                WHEN f.lid IS NULL THEN b.wt
                WHEN epoch_us(a.timestamp) - epoch_us(b.wts) <= epoch_us(f.wts) - epoch_us(a.timestamp) THEN b.wt
                ELSE f.wt END AS temperature,
           CASE WHEN b.lid IS NULL THEN f.wh
                WHEN f.lid IS NULL THEN b.wh
                WHEN epoch_us(a.timestamp) - epoch_us(b.wts) <= epoch_us(f.wts) - epoch_us(a.timestamp) THEN b.wh
                ELSE f.wh END AS humidity
    FROM a LEFT JOIN back b ON a.lid = b.lid LEFT JOIN fwd f ON a.lid = f.lid
), coerced AS (
    SELECT reading_id, city, timestamp,
           CAST(coalesce(aqi, 0) AS BIGINT) AS aqi,
           CAST(trunc(coalesce(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END, 0)) AS BIGINT) AS pm2_5,
           CAST(trunc(coalesce(CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END, 0)) AS BIGINT) AS pm10,
           CAST(trunc(coalesce(temperature, 0)) AS BIGINT) AS temperature,
           CAST(coalesce(humidity, 0) AS DOUBLE) AS humidity
    FROM joined
)
SELECT reading_id, city, timestamp, aqi, pm2_5, pm10, temperature, humidity,
       CAST(hour(timestamp) AS INTEGER) AS hour,
       CAST(day(timestamp) AS INTEGER) AS day,
       CAST(month(timestamp) AS INTEGER) AS month,
       CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(timestamp) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(coalesce(aqi - lag(aqi) OVER s, 0) AS DOUBLE) AS aqi_change,
       avg(aqi) OVER (s ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS aqi_3h_avg,
       avg(aqi) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS aqi_12h_avg,
       pm2_5 / (pm10 + 0.001) AS pm_ratio,
       CASE WHEN temperature > -50 AND temperature <= 0 THEN 'cold'
            WHEN temperature > 0 AND temperature <= 15 THEN 'cool'
            WHEN temperature > 15 AND temperature <= 25 THEN 'mild'
            WHEN temperature > 25 AND temperature <= 35 THEN 'warm'
            WHEN temperature > 35 AND temperature <= 60 THEN 'hot'
            ELSE 'nan' END AS temp_band
FROM coerced
WINDOW s AS (PARTITION BY city ORDER BY timestamp, reading_id)

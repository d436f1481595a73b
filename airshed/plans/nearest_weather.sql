-- Each pollution reading with the nearest weather reading of the same city.
-- Brute force: best reading at or before, best reading after, then the closer
-- one (the earlier on a tie). NaN measures count as missing.
WITH w AS (
    SELECT reading_id, city, timestamp,
           CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
           CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity
    FROM weather_readings
), a AS (
    SELECT row_number() OVER () AS lid, reading_id, city, timestamp, aqi, pm2_5, pm10
    FROM air_readings
), back AS (
    SELECT a.lid, w.reading_id AS wid, w.timestamp AS wts, w.temperature AS wt, w.humidity AS wh
    FROM a JOIN w ON a.city = w.city AND w.timestamp <= a.timestamp
    QUALIFY row_number() OVER (PARTITION BY a.lid ORDER BY w.timestamp DESC, w.reading_id DESC) = 1
), fwd AS (
    SELECT a.lid, w.reading_id AS wid, w.timestamp AS wts, w.temperature AS wt, w.humidity AS wh
    FROM a JOIN w ON a.city = w.city AND w.timestamp > a.timestamp
    QUALIFY row_number() OVER (PARTITION BY a.lid ORDER BY w.timestamp ASC, w.reading_id ASC) = 1
), pick AS (
    SELECT a.reading_id, a.city, a.timestamp, a.aqi, a.pm2_5, a.pm10,
           CASE WHEN b.lid IS NULL THEN FALSE
                WHEN f.lid IS NULL THEN TRUE
                ELSE epoch_us(a.timestamp) - epoch_us(b.wts) <= epoch_us(f.wts) - epoch_us(a.timestamp)
           END AS use_back,
           b.wid AS b_id, b.wts AS b_ts, b.wt AS b_t, b.wh AS b_h,
           f.wid AS f_id, f.wts AS f_ts, f.wt AS f_t, f.wh AS f_h
    FROM a LEFT JOIN back b ON a.lid = b.lid LEFT JOIN fwd f ON a.lid = f.lid
)
SELECT reading_id, city, timestamp, aqi, pm2_5, pm10,
       CASE WHEN use_back THEN b_id ELSE f_id END AS weather_reading_id,
       CASE WHEN use_back THEN b_ts ELSE f_ts END AS weather_timestamp,
       CASE WHEN use_back THEN b_t ELSE f_t END AS temperature,
       CASE WHEN use_back THEN b_h ELSE f_h END AS humidity
FROM pick

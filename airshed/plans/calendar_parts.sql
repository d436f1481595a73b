-- Calendar parts of each pollution reading's stored timestamp (Monday = 0).
SELECT reading_id, city, timestamp,
       CAST(hour(timestamp) AS INTEGER) AS hour,
       CAST(day(timestamp) AS INTEGER) AS day,
       CAST(month(timestamp) AS INTEGER) AS month,
       CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(timestamp) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM air_readings

-- Readings inside the default backfill window (as_of 2024-12-30 00:00, 90 days):
-- pollution by exact instants, weather by whole calendar dates.
SELECT 'pollution' AS side, reading_id, city, timestamp FROM air_readings
WHERE timestamp BETWEEN TIMESTAMP '2024-10-01 00:00:00' AND TIMESTAMP '2024-12-30 00:00:00'
UNION ALL
SELECT 'weather' AS side, reading_id, city, timestamp FROM weather_readings
WHERE CAST(timestamp AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2024-12-30'

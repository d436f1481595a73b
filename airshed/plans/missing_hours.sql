-- Runs of clock hours of the 90 days before 2024-12-30 in which a city has no reading.
WITH hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2024-12-29 23:00:00', INTERVAL 1 HOUR)) AS hour),
readings AS (SELECT 'pollution' AS series, city, date_trunc('hour', timestamp) AS hour FROM air_readings
             UNION SELECT 'weather', city, date_trunc('hour', timestamp) FROM weather_readings),
missing AS (
  SELECT c.city_id, c.city, c.latitude, c.longitude, s.series, h.hour
  FROM cities c CROSS JOIN (VALUES ('pollution'), ('weather')) s(series) CROSS JOIN hours h
  WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.series = s.series AND r.city = c.city AND r.hour = h.hour)),
runs AS (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY city_id, series ORDER BY hour)) AS run FROM missing)
SELECT city_id, city, latitude, longitude, series, min(hour) AS gap_start,
       max(hour) + INTERVAL 1 HOUR AS gap_end, count(*) AS n_hours
FROM runs GROUP BY city_id, city, latitude, longitude, series, run

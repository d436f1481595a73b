-- Per city and local date, mean particles and the index that straight lines between fixed points give them.
WITH zones AS (SELECT city, arg_min(timezone, city_id) AS zone FROM cities GROUP BY city),
days AS (
  SELECT a.city, CAST(timezone(coalesce(zone, 'UTC'), timezone('UTC', a.timestamp)) AS DATE) AS date,
         avg(pm2_5) FILTER (pm2_5 >= 0 AND NOT isnan(pm2_5)) AS pm2_5,
         avg(pm10) FILTER (pm10 >= 0 AND NOT isnan(pm10)) AS pm10
  FROM (SELECT DISTINCT ON (reading_id) * FROM air_readings) a LEFT JOIN zones z ON a.city = z.city
  GROUP BY 1, 2),
points AS (
  SELECT * FROM (VALUES
    ('pm2_5', 0, 9, 0, 50), ('pm2_5', 9, 35.4, 50, 100), ('pm2_5', 35.4, 55.4, 100, 150),
    ('pm2_5', 55.4, 125.4, 150, 200), ('pm2_5', 125.4, 225.4, 200, 300), ('pm2_5', 225.4, 325.4, 300, 500),
    ('pm10', 0, 54, 0, 50), ('pm10', 54, 154, 50, 100), ('pm10', 154, 254, 100, 150),
    ('pm10', 254, 354, 150, 200), ('pm10', 354, 424, 200, 300), ('pm10', 424, 604, 300, 500)
  ) t(measure, x0, x1, y0, y1)),
measured AS (
  SELECT city, date, 'pm2_5' AS measure, pm2_5 AS x FROM days WHERE pm2_5 IS NOT NULL
  UNION ALL SELECT city, date, 'pm10', pm10 FROM days WHERE pm10 IS NOT NULL),
indexed AS (
  SELECT city, date, max(coalesce(y0 + (x - x0) * (y1 - y0) / CAST(x1 - x0 AS DOUBLE), 500)) AS particle_index
  FROM measured m LEFT JOIN points p ON m.measure = p.measure AND x >= x0 AND x < x1 GROUP BY city, date)
SELECT d.city, d.date, pm2_5, pm10, particle_index,
       CASE WHEN particle_index IS NULL THEN NULL
            WHEN round(particle_index, 2) <= 50 THEN 'Good' WHEN round(particle_index, 2) <= 100 THEN 'Moderate'
            WHEN round(particle_index, 2) <= 150 THEN 'Unhealthy for Sensitive'
            WHEN round(particle_index, 2) <= 200 THEN 'Unhealthy'
            WHEN round(particle_index, 2) <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS aqi_label
FROM days d LEFT JOIN indexed i ON d.city = i.city AND d.date = i.date

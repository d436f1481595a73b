-- Runs of hours with a mean index of at least 4, up to 6 hours apart and with no better hour between.
WITH hours AS (
  SELECT city, date_trunc('hour', timestamp) AS hour, avg(aqi) AS index
  FROM (SELECT DISTINCT ON (reading_id) * FROM air_readings) WHERE aqi IS NOT NULL GROUP BY ALL),
bad AS (
  SELECT *, hour - lag(hour) OVER (PARTITION BY city ORDER BY hour) AS gap
  FROM (SELECT *, count(*) FILTER (index < 4) OVER (PARTITION BY city ORDER BY hour) AS better FROM hours)
  WHERE index >= 4),
runs AS (
  SELECT *, count(*) FILTER (gap > INTERVAL 6 HOUR) OVER (PARTITION BY city ORDER BY hour) AS run FROM bad)
SELECT city, min(hour) AS episode_start, max(hour) + INTERVAL 1 HOUR AS episode_end, count(*) AS n_hours,
       max(index) AS peak_aqi, avg(index) AS mean_aqi
FROM runs GROUP BY city, better, run

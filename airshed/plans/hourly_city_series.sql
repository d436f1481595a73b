-- Every clock hour between a city's first and last reading, with counts, means and trends over true hours.
WITH air AS (
  SELECT city, date_trunc('hour', timestamp) AS hour, count(*) AS n_air, avg(aqi) AS aqi,
         avg(pm2_5) FILTER (NOT isnan(pm2_5)) AS pm2_5, avg(pm10) FILTER (NOT isnan(pm10)) AS pm10
  FROM (SELECT DISTINCT ON (reading_id) * FROM air_readings) GROUP BY ALL),
weather AS (
  SELECT city, date_trunc('hour', timestamp) AS hour, count(*) AS n_weather,
         avg(temperature) FILTER (NOT isnan(temperature)) AS temperature,
         avg(humidity) FILTER (NOT isnan(humidity)) AS humidity
  FROM (SELECT DISTINCT ON (reading_id) * FROM weather_readings) GROUP BY ALL),
spans AS (
  SELECT city, min(hour) AS first, max(hour) AS last
  FROM (SELECT city, hour FROM air UNION ALL SELECT city, hour FROM weather) GROUP BY city),
hours AS (SELECT city, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS hour FROM spans)
SELECT city, hour, coalesce(n_air, 0) AS n_air, coalesce(n_weather, 0) AS n_weather,
       aqi, pm2_5, pm10, temperature, humidity,
       aqi - lag(aqi) OVER w AS aqi_change,
       avg(aqi) OVER (w ROWS 2 PRECEDING) AS aqi_3h_avg, avg(aqi) OVER (w ROWS 11 PRECEDING) AS aqi_12h_avg
FROM hours LEFT JOIN air USING (city, hour) LEFT JOIN weather USING (city, hour)
WINDOW w AS (PARTITION BY city ORDER BY hour)

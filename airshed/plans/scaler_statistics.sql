-- Per city and forecast feature: mean and population deviation (1 when 0)
-- over rows complete for the target and the 7 forecast features.
WITH stats AS (
    SELECT city, count(*) AS n_rows, avg(hour) AS m0, stddev_pop(hour) AS s0, avg(day_of_week) AS m1, stddev_pop(day_of_week) AS s1, avg(is_weekend) AS m2, stddev_pop(is_weekend) AS s2, avg(pm2_5) AS m3, stddev_pop(pm2_5) AS s3, avg(pm10) AS m4, stddev_pop(pm10) AS s4, avg(temperature) AS m5, stddev_pop(temperature) AS s5, avg(humidity) AS m6, stddev_pop(humidity) AS s6
    FROM aqi_features
    WHERE aqi IS NOT NULL AND hour IS NOT NULL AND day_of_week IS NOT NULL AND is_weekend IS NOT NULL AND pm2_5 IS NOT NULL AND pm10 IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND NOT isnan(humidity)
    GROUP BY city HAVING count(*) >= 10
)
SELECT city, 'hour' AS feature, 0 AS position, n_rows, m0 AS mean, CASE WHEN s0 = 0 THEN 1.0 ELSE s0 END AS scale FROM stats
UNION ALL
SELECT city, 'day_of_week' AS feature, 1 AS position, n_rows, m1 AS mean, CASE WHEN s1 = 0 THEN 1.0 ELSE s1 END AS scale FROM stats
UNION ALL
SELECT city, 'is_weekend' AS feature, 2 AS position, n_rows, m2 AS mean, CASE WHEN s2 = 0 THEN 1.0 ELSE s2 END AS scale FROM stats
UNION ALL
SELECT city, 'pm2_5' AS feature, 3 AS position, n_rows, m3 AS mean, CASE WHEN s3 = 0 THEN 1.0 ELSE s3 END AS scale FROM stats
UNION ALL
SELECT city, 'pm10' AS feature, 4 AS position, n_rows, m4 AS mean, CASE WHEN s4 = 0 THEN 1.0 ELSE s4 END AS scale FROM stats
UNION ALL
SELECT city, 'temperature' AS feature, 5 AS position, n_rows, m5 AS mean, CASE WHEN s5 = 0 THEN 1.0 ELSE s5 END AS scale FROM stats
UNION ALL
SELECT city, 'humidity' AS feature, 6 AS position, n_rows, m6 AS mean, CASE WHEN s6 = 0 THEN 1.0 ELSE s6 END AS scale FROM stats

-- Per city and class over complete rows: weight = n / (classes * class rows).
WITH c AS (
    SELECT city, CAST(aqi AS INTEGER) AS aqi_class, count(*) AS n_rows
    FROM aqi_features WHERE aqi IS NOT NULL AND hour IS NOT NULL AND day IS NOT NULL AND month IS NOT NULL AND day_of_week IS NOT NULL AND is_weekend IS NOT NULL AND pm2_5 IS NOT NULL AND pm10 IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND NOT isnan(humidity) AND aqi_change IS NOT NULL AND NOT isnan(aqi_change) AND aqi_3h_avg IS NOT NULL AND NOT isnan(aqi_3h_avg) AND aqi_12h_avg IS NOT NULL AND NOT isnan(aqi_12h_avg) AND pm_ratio IS NOT NULL AND NOT isnan(pm_ratio)
    GROUP BY city, CAST(aqi AS INTEGER)
)
SELECT city, aqi_class, n_rows,
       CAST(sum(n_rows) OVER (PARTITION BY city) AS DOUBLE)
         / (count(*) OVER (PARTITION BY city) * n_rows) AS weight
FROM c

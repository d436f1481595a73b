-- Per city: stored rows, complete full-set rows, complete forecast rows, permissions.
SELECT city, n_rows, n_full, n_forecast, n_full >= 50 AS can_train, n_forecast >= 10 AS can_forecast
FROM (
    SELECT city, count(*) AS n_rows,
           count(*) FILTER (WHERE aqi IS NOT NULL AND hour IS NOT NULL AND day IS NOT NULL AND month IS NOT NULL AND day_of_week IS NOT NULL AND is_weekend IS NOT NULL AND pm2_5 IS NOT NULL AND pm10 IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND NOT isnan(humidity) AND aqi_change IS NOT NULL AND NOT isnan(aqi_change) AND aqi_3h_avg IS NOT NULL AND NOT isnan(aqi_3h_avg) AND aqi_12h_avg IS NOT NULL AND NOT isnan(aqi_12h_avg) AND pm_ratio IS NOT NULL AND NOT isnan(pm_ratio)) AS n_full,
           count(*) FILTER (WHERE aqi IS NOT NULL AND hour IS NOT NULL AND day_of_week IS NOT NULL AND is_weekend IS NOT NULL AND pm2_5 IS NOT NULL AND pm10 IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND NOT isnan(humidity)) AS n_forecast
    FROM aqi_features GROUP BY city
)

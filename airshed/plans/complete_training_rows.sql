-- Stored rows complete (non-NULL, not NaN) for the target and the 13 full-set features.
SELECT _id, city, aqi, hour, day, month, day_of_week, is_weekend, pm2_5, pm10, temperature, humidity,
       aqi_change, aqi_3h_avg, aqi_12h_avg, pm_ratio
FROM aqi_features
WHERE aqi IS NOT NULL AND hour IS NOT NULL AND day IS NOT NULL AND month IS NOT NULL AND day_of_week IS NOT NULL AND is_weekend IS NOT NULL AND pm2_5 IS NOT NULL AND pm10 IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND NOT isnan(humidity) AND aqi_change IS NOT NULL AND NOT isnan(aqi_change) AND aqi_3h_avg IS NOT NULL AND NOT isnan(aqi_3h_avg) AND aqi_12h_avg IS NOT NULL AND NOT isnan(aqi_12h_avg) AND pm_ratio IS NOT NULL AND NOT isnan(pm_ratio)

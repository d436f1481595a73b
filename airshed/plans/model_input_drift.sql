-- Per current model and input, the greatest difference in cumulative share between values before and since training.
WITH models AS (
  SELECT city, model_name, trained_at, TRY_CAST(trained_at AS TIMESTAMP) AS trained FROM model_registry
  QUALIFY row_number() OVER (PARTITION BY city, model_name ORDER BY trained_at DESC, registry_id DESC) = 1),
stored AS (
  SELECT * FROM aqi_features QUALIFY row_number() OVER (PARTITION BY city, timestamp ORDER BY _id DESC) = 1),
measured AS (
  UNPIVOT (SELECT city, timestamp, aqi::DOUBLE AS aqi, pm2_5::DOUBLE AS pm2_5, pm10::DOUBLE AS pm10,
                  temperature::DOUBLE AS temperature, humidity, aqi_change, aqi_3h_avg, aqi_12h_avg, pm_ratio FROM stored)
  ON aqi, pm2_5, pm10, temperature, humidity, aqi_change, aqi_3h_avg, aqi_12h_avg, pm_ratio
  INTO NAME feature VALUE value),
counts AS (
  SELECT city, model_name, feature, value, count(*) FILTER (timestamp <= trained) AS b, count(*) FILTER (timestamp > trained) AS s
  FROM models JOIN measured USING (city) WHERE trained IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
shares AS (
  SELECT city, model_name, feature, sum(b) OVER k AS all_b, sum(s) OVER k AS all_s,
         sum(b) OVER (k ORDER BY value) AS run_b, sum(s) OVER (k ORDER BY value) AS run_s
  FROM counts WINDOW k AS (PARTITION BY city, model_name, feature)),
drifts AS (
  SELECT city, model_name, feature, max(all_b)::BIGINT AS n_before, max(all_s)::BIGINT AS n_since,
         CASE WHEN max(all_b) > 0 AND max(all_s) > 0 THEN max(abs(run_b / all_b - run_s / all_s)) END AS drift
  FROM shares GROUP BY ALL),
features AS (SELECT unnest(['aqi', 'pm2_5', 'pm10', 'temperature', 'humidity', 'aqi_change', 'aqi_3h_avg',
                            'aqi_12h_avg', 'pm_ratio']) AS feature)
SELECT city, model_name, feature, trained_at, coalesce(n_before, 0) AS n_before, coalesce(n_since, 0) AS n_since, drift
FROM (SELECT * FROM models CROSS JOIN features WHERE trained IS NOT NULL) LEFT JOIN drifts USING (city, model_name, feature)

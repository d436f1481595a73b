-- Per table side and city: rows, rows over a day late, mean and max arrival lag in hours.
WITH l AS (
    SELECT 'pollution' AS side, city, date_diff('second', timestamp, ingested_at) / 3600.0 AS lag FROM air_readings
    UNION ALL
    SELECT 'weather' AS side, city, date_diff('second', timestamp, ingested_at) / 3600.0 AS lag FROM weather_readings
)
SELECT side, city, count(*) AS n_rows, count(*) FILTER (WHERE lag > 24) AS n_late,
       avg(lag) AS mean_lag_hours, max(lag) AS max_lag_hours
FROM l GROUP BY side, city

-- Per reading table and arrival date, rows landed and the largest delay in seconds.
SELECT table_name, CAST(ingested_at AS DATE) AS arrival_date, count(*) AS n_rows,
       max(date_diff('microsecond', timestamp, ingested_at)) / 1e6 AS max_delay_s
FROM (SELECT 'air_readings' AS table_name, timestamp, ingested_at FROM air_readings
      UNION ALL SELECT 'weather_readings', timestamp, ingested_at FROM weather_readings)
GROUP BY ALL

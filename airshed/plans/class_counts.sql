-- Stored rows per city and index class; a NULL index is its own class.
SELECT city, CAST(aqi AS INTEGER) AS aqi_class, count(*) AS n_rows
FROM aqi_features GROUP BY city, CAST(aqi AS INTEGER)

-- Pollution reading times converted from UTC to the city's IANA zone.
WITH j AS (
    SELECT a.reading_id, a.city, a.timestamp, c.timezone,
           CASE WHEN c.timezone IS NOT NULL
                THEN timezone(c.timezone, timezone('UTC', a.timestamp)) END AS local_timestamp
    FROM air_readings a LEFT JOIN cities c ON a.city = c.city
)
SELECT reading_id, city, timestamp, timezone, local_timestamp,
       CAST(local_timestamp AS DATE) AS local_date,
       CAST(hour(local_timestamp) AS INTEGER) AS local_hour,
       CAST(isodow(local_timestamp) - 1 AS INTEGER) AS local_day_of_week
FROM j

-- First list element of every well-formed current pollution poll.
-- Absent measure (or absent parent object) gives 0, JSON null gives NULL.
WITH p AS (
    SELECT payload_id, city, json_extract(body, '$.list[0]') AS e
    FROM (SELECT payload_id, city, kind, fetched_at,
                 CASE WHEN json_valid(body) THEN body END AS body FROM payloads) src
    WHERE kind = 'pollution_current' AND body IS NOT NULL AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.list') = 'ARRAY' AND json_array_length(body, '$.list') > 0
)
SELECT payload_id, city,
       make_timestamp(CAST(round(CAST(json_extract(e, '$.dt') AS DOUBLE) * 1000000) AS BIGINT)) AS timestamp,
       CASE WHEN json_type(e, '$.main.aqi') IS NULL THEN 0
            WHEN json_type(e, '$.main.aqi') = 'NULL' THEN NULL
            ELSE CAST(json_extract(e, '$.main.aqi') AS BIGINT) END AS aqi,
       CASE WHEN json_type(e, '$.components.pm2_5') IS NULL THEN 0
            WHEN json_type(e, '$.components.pm2_5') = 'NULL' THEN NULL
            ELSE CAST(json_extract(e, '$.components.pm2_5') AS DOUBLE) END AS pm2_5,
       CASE WHEN json_type(e, '$.components.pm10') IS NULL THEN 0
            WHEN json_type(e, '$.components.pm10') = 'NULL' THEN NULL
            ELSE CAST(json_extract(e, '$.components.pm10') AS DOUBLE) END AS pm10
FROM p
WHERE json_type(e, '$.dt') IN ('BIGINT', 'UBIGINT', 'DOUBLE')

-- One reading per list element of pollution history payloads whose every
-- element has a numeric dt and main and components objects.
WITH p AS (
    SELECT payload_id, city, body, json_array_length(body, '$.list') AS n
    FROM (SELECT payload_id, city, kind, fetched_at,
                 CASE WHEN json_valid(body) THEN body END AS body FROM payloads) src
    WHERE kind = 'pollution_history' AND body IS NOT NULL AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.list') = 'ARRAY' AND json_array_length(body, '$.list') > 0
), el AS (
    SELECT payload_id, city, n, CAST(i AS INTEGER) AS pos,
           json_extract(body, '$.list[' || i || ']') AS e
    FROM p, range(0, CAST((SELECT max(n) FROM p) AS BIGINT)) r(i)
    WHERE i < n
), good AS (
    SELECT payload_id FROM el
    GROUP BY payload_id
    HAVING bool_and(coalesce(json_type(e, '$.dt') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), FALSE)
                    AND coalesce(json_type(e, '$.main') = 'OBJECT', FALSE)
                    AND coalesce(json_type(e, '$.components') = 'OBJECT', FALSE))
)
SELECT payload_id, pos, city,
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
FROM el WHERE payload_id IN (SELECT payload_id FROM good)

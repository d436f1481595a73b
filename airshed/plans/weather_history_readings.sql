-- One reading per hour of weather history payloads whose three hourly arrays
-- are present, non-empty, of equal length, with every time as YYYY-MM-DDTHH:MM.
WITH p AS (
    SELECT payload_id, city,
           json_extract(body, '$.hourly.time') AS t,
           json_extract(body, '$.hourly.temperature_2m') AS tt,
           json_extract(body, '$.hourly.relativehumidity_2m') AS hh
    FROM (SELECT payload_id, city, kind, fetched_at,
                 CASE WHEN json_valid(body) THEN body END AS body FROM payloads) src
    WHERE kind = 'weather_history' AND body IS NOT NULL AND json_type(body) = 'OBJECT'
), a AS (
    SELECT *, json_array_length(t) AS n FROM p
    WHERE json_type(t) = 'ARRAY' AND json_type(tt) = 'ARRAY' AND json_type(hh) = 'ARRAY'
      AND json_array_length(t) > 0
      AND json_array_length(t) = json_array_length(tt) AND json_array_length(t) = json_array_length(hh)
), el AS (
    SELECT payload_id, city, CAST(i AS INTEGER) AS pos,
           json_extract(t, '$[' || i || ']') AS tj,
           json_extract(tt, '$[' || i || ']') AS tempj,
           json_extract(hh, '$[' || i || ']') AS humj
    FROM a, range(0, CAST((SELECT max(n) FROM a) AS BIGINT)) r(i)
    WHERE i < n
), good AS (
    SELECT payload_id FROM el GROUP BY payload_id
    HAVING bool_and(coalesce(json_type(tj) = 'VARCHAR'
                             AND regexp_full_match(json_extract_string(tj, '$'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}')
                             AND try_strptime(json_extract_string(tj, '$'), '%Y-%m-%dT%H:%M') IS NOT NULL, FALSE))
)
SELECT payload_id, pos, city,
       CAST(strptime(json_extract_string(tj, '$'), '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS timestamp,
       CASE WHEN json_type(tempj) = 'NULL' THEN NULL ELSE CAST(tempj AS DOUBLE) END AS temperature,
       CASE WHEN json_type(humj) = 'NULL' THEN NULL ELSE CAST(humj AS DOUBLE) END AS humidity
FROM el WHERE payload_id IN (SELECT payload_id FROM good)

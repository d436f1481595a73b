-- Every well-formed current weather poll; wind speed stands in for humidity.
WITH p AS (
    SELECT payload_id, city, json_extract(body, '$.current_weather') AS c
    FROM (SELECT payload_id, city, kind, fetched_at,
                 CASE WHEN json_valid(body) THEN body END AS body FROM payloads) src
    WHERE kind = 'weather_current' AND body IS NOT NULL AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.current_weather') = 'OBJECT'
      AND json_type(body, '$.current_weather.time') = 'VARCHAR'
), t AS (
    SELECT *, json_extract_string(c, '$.time') AS txt FROM p
)
SELECT payload_id, city,
       CAST(try_strptime(txt, '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS timestamp,
       CASE WHEN json_type(c, '$.temperature') IS NULL THEN 0
            WHEN json_type(c, '$.temperature') = 'NULL' THEN NULL
            ELSE CAST(json_extract(c, '$.temperature') AS DOUBLE) END AS temperature,
       CASE WHEN json_type(c, '$.windspeed') IS NULL THEN 0
            WHEN json_type(c, '$.windspeed') = 'NULL' THEN NULL
            ELSE CAST(json_extract(c, '$.windspeed') AS DOUBLE) END AS humidity
FROM t
WHERE regexp_full_match(txt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}')
  AND try_strptime(txt, '%Y-%m-%dT%H:%M') IS NOT NULL

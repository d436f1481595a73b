-- Every payload that yields no typed row, with the first reason that applies.
WITH p AS (
    SELECT payload_id, city, kind, fetched_at, body,
           coalesce(body IS NOT NULL AND json_type(body) = 'OBJECT', FALSE) AS obj
    FROM (SELECT payload_id, city, kind, fetched_at,
                 CASE WHEN json_valid(body) THEN body END AS body FROM payloads) src
), pol_el AS (
    SELECT payload_id, kind, json_extract(body, '$.list[' || i || ']') AS e, i
    FROM (SELECT *, json_array_length(body, '$.list') AS n FROM p
          WHERE obj AND kind IN ('pollution_current', 'pollution_history')
            AND json_type(body, '$.list') = 'ARRAY') q,
         range(0, 100000) r(i)
    WHERE i < n AND (kind = 'pollution_history' OR i = 0)
), pol_ok AS (
    SELECT payload_id FROM pol_el GROUP BY payload_id, kind
    HAVING CASE WHEN kind = 'pollution_current'
                THEN bool_and(coalesce(json_type(e, '$.dt') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), FALSE))
                ELSE bool_and(coalesce(json_type(e, '$.dt') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), FALSE)
                              AND coalesce(json_type(e, '$.main') = 'OBJECT', FALSE)
                              AND coalesce(json_type(e, '$.components') = 'OBJECT', FALSE)) END
), cw_ok AS (
    SELECT payload_id FROM p
    WHERE kind = 'weather_current' AND obj
      AND json_type(body, '$.current_weather') = 'OBJECT'
      AND json_type(body, '$.current_weather.time') = 'VARCHAR'
      AND regexp_full_match(json_extract_string(body, '$.current_weather.time'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}')
      AND try_strptime(json_extract_string(body, '$.current_weather.time'), '%Y-%m-%dT%H:%M') IS NOT NULL
), wh AS (
    SELECT payload_id,
           json_extract(body, '$.hourly.time') AS t,
           json_extract(body, '$.hourly.temperature_2m') AS tt,
           json_extract(body, '$.hourly.relativehumidity_2m') AS hh
    FROM p WHERE kind = 'weather_history' AND obj
), wh_arr AS (
    SELECT payload_id, t, json_array_length(t) AS n FROM wh
    WHERE json_type(t) = 'ARRAY' AND json_type(tt) = 'ARRAY' AND json_type(hh) = 'ARRAY'
      AND json_array_length(t) > 0
      AND json_array_length(t) = json_array_length(tt) AND json_array_length(t) = json_array_length(hh)
), wh_ok AS (
    SELECT payload_id FROM wh_arr, range(0, 100000) r(i)
    WHERE i < n
    GROUP BY payload_id
    HAVING bool_and(coalesce(json_type(t, '$[' || i || ']') = 'VARCHAR'
                             AND regexp_full_match(json_extract_string(t, '$[' || i || ']'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}')
                             AND try_strptime(json_extract_string(t, '$[' || i || ']'), '%Y-%m-%dT%H:%M') IS NOT NULL, FALSE))
), accepted AS (
    SELECT payload_id FROM pol_ok UNION SELECT payload_id FROM cw_ok UNION SELECT payload_id FROM wh_ok
), arrays AS (
    SELECT payload_id,
           json_type(t) = 'ARRAY' AND json_type(tt) = 'ARRAY' AND json_type(hh) = 'ARRAY' AS present,
           json_array_length(t) = json_array_length(tt) AND json_array_length(t) = json_array_length(hh) AS equal,
           json_array_length(t) AS n
    FROM wh
)
SELECT p.payload_id, p.city, p.kind, p.fetched_at,
       CASE WHEN p.kind IS NULL OR p.kind NOT IN ('pollution_current', 'pollution_history', 'weather_current', 'weather_history')
                 THEN 'unknown_kind'
            WHEN NOT p.obj THEN 'invalid_json'
            WHEN p.kind IN ('pollution_current', 'pollution_history')
                 AND (coalesce(json_type(p.body, '$.list'), '') <> 'ARRAY' OR json_array_length(p.body, '$.list') = 0)
                 THEN 'empty_list'
            WHEN p.kind = 'weather_history' AND a.present AND a.equal AND a.n = 0 THEN 'empty_list'
            WHEN p.kind = 'weather_history' AND a.present AND NOT a.equal THEN 'length_mismatch'
            ELSE 'missing_field' END AS reason
FROM p LEFT JOIN arrays a ON p.payload_id = a.payload_id
WHERE p.payload_id NOT IN (SELECT payload_id FROM accepted)

-- The typed segments of some sessions, with each session's upload time.
WITH readable AS (
    SELECT persona_guid, uploaded_at, try_cast(slopes_and_lifts AS JSON) AS body FROM {rows}
), elements AS (
    SELECT persona_guid, uploaded_at,
        unnest(if(json_type(body) = 'OBJECT', [body], json_extract(body, '$[*]'))) AS e
    FROM readable
)
SELECT
    persona_guid,
    try_cast(regexp_extract(e ->> 'id', '^[+-]?[0-9]+$') AS BIGINT) AS id,
    e ->> 'skiAreaId' AS ski_area_id,
    e ->> 'type' AS segment_type,
    try_cast(regexp_replace(e ->> 'start', '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS start_time,
    try_cast(regexp_replace(e ->> 'end', '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS end_time,
    try_cast(e ->> 'distance' AS DOUBLE) AS distance,
    try_cast(e ->> 'speed' AS DOUBLE) AS speed,
    try_cast(regexp_extract(e ->> 'completionPercentage', '^[+-]?[0-9]+$') AS INT)
        AS completion_percentage,
    uploaded_at
FROM elements

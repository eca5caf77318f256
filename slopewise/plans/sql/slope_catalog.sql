WITH integers AS (
    SELECT *, list_transform(
        json_extract_string(e, [
            '$.state', '$.rid', '$.pid', '$.skiresort.pid', '$.data.length',
            '$.data.altitude.start', '$.data.altitude.end', '$.data.height-difference', '$.duration'
        ]),
        lambda text: regexp_extract(text, '^[+-]?[0-9]+$')
    ) AS digits
    FROM {catalog_items}
    WHERE document_name = 'pistebasis'
)
SELECT
    document_id,
    item_no,
    try_cast(digits[1] AS INT) AS state,
    try_cast(digits[2] AS BIGINT) AS rid,
    try_cast(digits[3] AS BIGINT) AS pid,
    e ->> 'slopeType' AS slope_type,
    try_cast(digits[4] AS BIGINT) AS ski_resort_pid,
    e ->> 'slopetype' AS difficulty,
    e ->> 'regionId' AS region_id,
    e ->> '$.name.it' AS name,
    e ->> '$.description.it' AS description,
    try_cast(digits[5] AS INT) AS length,
    try_cast(digits[6] AS INT) AS altitude_start,
    try_cast(digits[7] AS INT) AS altitude_end,
    try_cast(digits[8] AS INT) AS height_difference,
    try_cast(digits[9] AS INT) AS duration,
    try_cast(e ->> '$.location.lat' AS DOUBLE) AS latitude,
    try_cast(e ->> '$.location.lon' AS DOUBLE) AS longitude
FROM integers

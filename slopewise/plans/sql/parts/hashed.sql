-- The word count and word-hashing vector of every different text in some rows.
WITH texts AS (
    SELECT text, row_number() OVER (ORDER BY text) AS text_no,
        regexp_extract_all(lower(coalesce(text, '')), '[\pL\pN]+') AS found
    FROM (SELECT DISTINCT text FROM {rows})
), sums AS (
    SELECT text_no, ('0x' || digest[1:8])::BIGINT % @width AS place,
        sum(1 - 2 * (('0x' || digest[9:10])::INT % 2))::DOUBLE AS total
    FROM (SELECT text_no, md5(unnest(found)) AS digest FROM texts)
    GROUP BY ALL
), vectors AS (
    SELECT text_no, list(coalesce(total, 0) ORDER BY place) AS totals, sqrt(sum(total ** 2)) AS norm
    FROM (SELECT text_no, unnest(range(@width)) AS place FROM texts) LEFT JOIN sums USING (text_no, place)
    GROUP BY ALL
)
SELECT text, len(found) AS words,
    list_transform(totals, lambda x: coalesce(x / nullif(norm, 0), 0)) AS embedding
FROM texts JOIN vectors USING (text_no)

-- The overlapping chunks of some doc_id, text rows.
WITH RECURSIVE cuts (doc_id, chunk_no, start_char, chunk, next_char, rest) AS (
    SELECT doc_id, -1, 0, '', 1, text FROM {rows} WHERE text <> ''
    UNION ALL
    SELECT doc_id, chunk_no + 1, next_char, left(rest, size), (next_char + size - @overlap)::INT,
        if(length(rest) > @size, substr(rest, size - @overlap + 1), NULL)
    FROM (
        SELECT *, substr(rest, @size // 2 + 1, @size - @size // 2) AS half,
            if(length(rest) <= @size, @size, @size // 2 + length(coalesce(
                nullif(regexp_extract(half, '(?s)^.*\n\n'), ''),
                nullif(regexp_extract(half, '(?s)^.*\n'), ''),
                nullif(regexp_extract(half, '(?s)^.* '), ''),
                half
            ))) AS size
        FROM cuts
        WHERE rest IS NOT NULL
    )
)
SELECT doc_id, chunk_no, start_char, chunk FROM cuts WHERE chunk_no >= 0

WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
           list_filter(string_split(t, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, place
    FROM (SELECT doc_id, unnest(range(len(w))) place, unnest(w) a, unnest(w[2:]) b, unnest(w[3:]) c
          FROM texts)
    WHERE c IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated) GROUP BY ALL
)
SELECT doc_id, len(w) AS n_words,
       length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND 2 * n_dup_lines <= len(lines)
           AND 4 * n_symbols <= n_words
           AND 5 * len(regexp_extract_all(t, '[A-Z]')) <= 2 * length(t)
           AND 2 * len(regexp_extract_all(t, '[[:digit:][:punct:]]')) <= word_chars
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM texts LEFT JOIN covered USING (doc_id)

WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT letter AS filter_order FROM letters
    UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
           regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w
    FROM documents
), judged AS (
    SELECT part,
           if(len(w) < 50, 'A', '')
           || if(100 * len(list_distinct(w)) < 65 * len(w), 'B', '')
           || if(100 * len(regexp_extract_all(t, '[A-Z]')) > 5 * length(t), 'C', '')
           || if(regexp_matches(t, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY t), 'E', '') AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           len(list_filter(range(1, step), lambda i: contains(failed, filter_order[i]))) > 0 AS gone
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), orders, range(1, 6) steps(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step,
       sum(if(NOT gone AND NOT fails, n, 0))::BIGINT AS kept,
       sum(if(NOT gone AND fails, n, 0))::BIGINT AS removed,
       sum(if(gone AND fails, n, 0))::BIGINT AS redundant,
       sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
       sum(if(NOT gone AND fails AND good, n, 0))::BIGINT AS good_lost,
       sum(if(NOT gone AND fails AND toxic, n, 0))::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, fates.step, letter

WITH words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), ahead AS (
    SELECT doc_id, item_id, place, n, list(word) OVER (
        PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT doc_id, item_id, len(w) n, unnest(range(len(w))) place, unnest(w) word FROM words)
), windows AS (
    SELECT item_id, run FROM ahead WHERE doc_id IS NULL AND len(run) = least(n, 10)
), hits AS (
    SELECT doc_id, windows.item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS width FROM ahead) runs
    JOIN windows ON windows.run = runs.run[1:width]
    WHERE doc_id IS NOT NULL
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM words WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

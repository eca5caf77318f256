WITH elements AS (
    SELECT label, generate_subscripts(vector, 1) AS i, unnest(vector) AS x FROM {usable_embeddings}
)
SELECT label, max(n) AS vectors, list(s ORDER BY i) AS total, list(s / n ORDER BY i) AS mean
FROM (SELECT label, i, count(*) AS n, sum(x) AS s FROM elements GROUP BY ALL)
GROUP BY ALL

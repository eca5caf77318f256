WITH usable AS (FROM {usable_embeddings}),
pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id, round(list_distance(a.vector, b.vector), 6) AS distance
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbor_id)::INT AS rank,
    neighbor_id, distance
FROM pairs
QUALIFY rank <= 3

WITH embedded AS (
    SELECT id, visits, embedding FROM {complete_pistes} JOIN {piste_text_embedding_raw} USING (id)
), pairs AS (
    SELECT a.id, b.id AS id_other, round(list_distance(a.embedding, b.embedding), 6) AS distance
    FROM embedded a JOIN embedded b ON a.id <> b.id
    WHERE a.visits > 0
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY distance, id_other)::INT AS rank, id_other,
    distance
FROM pairs
QUALIFY rank <= 3

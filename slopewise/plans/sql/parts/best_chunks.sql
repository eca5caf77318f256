-- Every question's five most similar chunks of some doc_id, text rows.
WITH asked AS (SELECT question_id, question AS text FROM guide_questions),
stored AS (FROM {indexed of {rows}} WHERE list_dot_product(embedding, embedding) > 0),
scored AS (
    SELECT question_id, doc_id, chunk_no,
        round(list_cosine_similarity(q.embedding, stored.embedding), 6) AS score
    FROM asked JOIN {hashed of asked} q USING (text), stored
    WHERE list_dot_product(q.embedding, q.embedding) > 0
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY question_id ORDER BY score DESC, doc_id, chunk_no
    )::INT AS rank
    FROM scored
    QUALIFY rank <= 5
)
SELECT question_id, rank, doc_id, chunk_no, score, chunk
FROM ranked JOIN stored USING (doc_id, chunk_no)

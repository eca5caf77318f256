-- The embeddings that have exactly 64 finite elements.
SELECT vec_id, label, embedding::DOUBLE[] AS vector
FROM embeddings
WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64

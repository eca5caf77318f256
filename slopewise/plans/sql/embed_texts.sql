SELECT doc_id, words, embedding
FROM documents d JOIN {hashed of documents} h ON d.text IS NOT DISTINCT FROM h.text

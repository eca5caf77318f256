SELECT doc_id, update_id, action, length(stored.text)::INT AS stored_chars,
    length(merged.text)::INT AS sent_chars
FROM {guide_upsert} merged LEFT JOIN guide_documents stored USING (doc_id)
WHERE action <> 'unchanged'

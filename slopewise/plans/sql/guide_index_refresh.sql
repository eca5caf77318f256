WITH upserted AS (FROM {guide_upsert})
SELECT i.*, action = 'unchanged' AS reused FROM {indexed of upserted} i JOIN upserted USING (doc_id)

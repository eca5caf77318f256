WITH guides AS (FROM {guide_upsert}), articles AS (SELECT doc_id::TEXT AS doc_id, text FROM documents)
SELECT 'guides' AS collection, 'v1' AS index_name, * FROM {indexed of guides}
UNION ALL
SELECT 'guides', 'v2', * FROM {indexed of guides, size=400, overlap=40, width=128}
UNION ALL
SELECT 'articles', 'v1', * FROM {indexed of articles, size=2000, overlap=200, width=128}

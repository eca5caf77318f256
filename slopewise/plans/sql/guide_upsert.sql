WITH winners AS (
    FROM guide_updates
    WHERE doc_id IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY doc_id)
)
SELECT doc_id, if(update_id IS NULL, d.text, w.text) AS text, update_id,
    CASE
        WHEN d.doc_id IS NULL THEN 'inserted'
        WHEN update_id IS NOT NULL AND d.text IS DISTINCT FROM w.text THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM guide_documents d FULL JOIN winners w USING (doc_id)

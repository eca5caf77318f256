WITH upserted AS (FROM {guide_upsert}),
hits AS (
    SELECT question_id, list(doc_id ORDER BY rank) AS docs, list(chunk_no ORDER BY rank) AS chunks,
        list(score ORDER BY rank) AS best,
        string_agg(chunk, chr(10) || '---' || chr(10) ORDER BY rank) AS context
    FROM {best_chunks of upserted}
    WHERE rank <= 4
    GROUP BY ALL
)
SELECT question_id, coalesce(docs, []) AS doc_ids, coalesce(chunks, []) AS chunk_nos,
    coalesce(best, []) AS scores, 'Answer from the guides only' AS system_message,
    concat('Question: ', question, ' Guides: ', context) AS user_message,
    array_to_string(regexp_extract_all(user_message, '[^ \t\r\n]+')[1:60], ' ') AS answer
FROM guide_questions LEFT JOIN hits USING (question_id)
WHERE question IS NOT NULL

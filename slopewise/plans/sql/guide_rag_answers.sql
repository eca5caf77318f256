WITH upserted AS (FROM {guide_upsert})
SELECT question_id, doc_id, chunk_no, score,
    'You are a friendly and helpful chatbot' AS system_message,
    concat('Given the context', chr(10), ':', chunk, chr(10), 'Answer the question: ', question)
        AS user_message,
    array_to_string(regexp_extract_all(user_message, '[^ \t\r\n]+')[1:100], ' ') AS answer
FROM guide_questions LEFT JOIN (FROM {best_chunks of upserted} WHERE rank = 1) USING (question_id)
WHERE question IS NOT NULL

WITH contexts AS (
    SELECT question_id, list(doc_id ORDER BY rank) AS ids,
        string_agg(chunk, chr(10) ORDER BY rank) AS joined
    FROM {guide_vector_search}
    WHERE rank <= 3
    GROUP BY ALL
)
SELECT question_id, coalesce(ids, []) AS doc_ids, coalesce(joined, '') AS context,
    [
        struct_pack(role := 'system', content := 'You are a friendly and helpful chatbot'),
        struct_pack(role := 'user', content := concat(
            'Given the context', chr(10), ':', joined, chr(10), 'Answer the question: ', question
        ))
    ] AS messages
FROM guide_questions LEFT JOIN contexts USING (question_id)
WHERE question IS NOT NULL

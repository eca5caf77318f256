-- Every element of "items" in every well-formed catalogue document.
SELECT document_id, name AS document_name, generate_subscripts(items, 1)::INT AS item_no,
    unnest(items) AS e
FROM (
    SELECT *, json_extract(try_cast(content AS JSON), '$.items[*]') AS items FROM catalog_documents
)

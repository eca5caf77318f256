SELECT document_id, item_no, e ->> 'rid' AS region_id, e ->> '$.name.it' AS name
FROM {catalog_items}
WHERE document_name = 'talschaften'

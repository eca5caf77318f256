SELECT * EXCLUDE (document_id) FROM {valid_slopes}

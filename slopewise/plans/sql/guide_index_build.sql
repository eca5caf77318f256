SELECT * FROM {indexed of guide_documents}

"""Question answering over documents: ingestion, chunking, embedding, search and generation."""

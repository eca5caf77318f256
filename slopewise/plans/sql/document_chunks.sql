SELECT * FROM {chunks of documents}

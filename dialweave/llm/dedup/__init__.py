"""Near-duplicate detection for texts (``simhash``) and embedding vectors (``embeddings``)."""

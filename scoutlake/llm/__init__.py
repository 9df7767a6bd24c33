"""Corpus preparation for language-model training: deduplication, filtering,
scoring and packing of documents, web pages and embeddings."""

"""Corpus preparation for language-model training: cleaning, deduplication, scoring and packing of documents."""

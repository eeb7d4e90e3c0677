"""Preparing text for language-model training: scoring, filtering, deduplicating,
scanning, mixing and tokenizing a corpus of documents."""

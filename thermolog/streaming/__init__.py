"""Structured Streaming jobs: ingest, resume, and views kept current per batch."""

"""Readers: topic records (bounded and streaming), stored tables, commit logs."""

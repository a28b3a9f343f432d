"""Structured Streaming jobs: CDC ingest, live spend, stream enrichment."""

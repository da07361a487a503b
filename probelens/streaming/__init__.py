"""Structured Streaming jobs: running dashboard queries and incremental capture ingestion."""

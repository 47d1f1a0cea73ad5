"""Structured Streaming versions of the ingest, statistics and scoring jobs."""

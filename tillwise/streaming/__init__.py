"""Structured Streaming versions of the ingest, revenue, dimension and landing checks."""

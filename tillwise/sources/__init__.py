"""Scans and sinks: Parquet tables, CSV exports (as files or as text lines), JDBC."""

"""Readers and writers for external data: Parquet, CSV, JSON responses, databases and URLs."""

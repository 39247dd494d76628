"""Catalog tables with atomic loads, and the views that expose them to analysts."""

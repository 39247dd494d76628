"""Data quality reports, and quality gates that a table must pass before it is published."""

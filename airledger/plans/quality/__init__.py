"""Data quality checks and audits of the feeds: invalid, missing or duplicate data, and drift."""

"""Declarative data quality checks. Each returns rows with a non-null ``is_ok`` column."""

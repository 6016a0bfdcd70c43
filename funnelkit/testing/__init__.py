"""Helpers for comparing Spark results with DuckDB reference SQL in tests."""

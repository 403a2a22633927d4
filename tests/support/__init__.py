"""Test helpers for building synthetic rows and files and comparing results with DuckDB."""

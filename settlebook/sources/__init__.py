"""Data sources and sinks: extract files, Parquet tables and the warehouse."""

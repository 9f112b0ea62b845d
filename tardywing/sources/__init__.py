"""Data sources and sinks: files, Parquet tables, catalog tables, databases and metrics."""

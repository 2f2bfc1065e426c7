"""Data sources and sinks: Parquet tables, CSV files, topics and tables that support upserts."""

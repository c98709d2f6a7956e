"""Data sources and sinks: feeds, Parquet tables, CSV directories and SQL."""

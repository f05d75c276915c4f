"""Data sources and sinks: raw feeds, text files and Parquet tables."""

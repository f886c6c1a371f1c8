"""Data sources and sinks: delivered files, Parquet folders and relational databases."""

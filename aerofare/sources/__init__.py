"""Readers and writers: Parquet tables, the CSV fare export and its file streams."""

"""Readers and writers: the JSON-lines log, Parquet event tables, status CSV."""

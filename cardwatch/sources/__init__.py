"""Readers and writers: Parquet tables, landing folders, workbooks and CSV extracts."""

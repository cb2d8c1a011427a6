"""Readers and writers: Parquet tables, raw CSV lines, JSON Lines records and prediction files."""

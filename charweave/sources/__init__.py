"""Readers and writers: parquet input tables and the line-oriented text formats."""

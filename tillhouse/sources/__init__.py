"""Readers and writers: Parquet folders, delimited files, relational tables and stored tables."""

"""Readers and writers for Parquet directories, databases, delimited text, stored tables and snapshots."""

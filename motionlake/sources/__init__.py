"""Readers and writers: JSON Lines, Parquet, catalog tables and raw delivered lines."""

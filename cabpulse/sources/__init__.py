"""Readers and writers: raw JSON dumps, Parquet tables, the dump service and databases."""

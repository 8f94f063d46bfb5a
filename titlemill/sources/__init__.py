"""Readers and writers for raw feeds, CSV, keyed Parquet tables, databases and scratch space."""

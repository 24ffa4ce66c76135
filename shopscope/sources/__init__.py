"""Readers and writers: Parquet tables, CSV files and landed CSV export lines."""

"""Readers and writers: fixed-width and daily text, CSV, Parquet tables and directory listings."""

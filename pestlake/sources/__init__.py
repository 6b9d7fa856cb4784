"""Readers and writers for Parquet tables, JSON page files and the error directory."""

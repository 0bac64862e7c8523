"""Readers and writers for Parquet tables, CSV directories and the tables that jobs publish."""

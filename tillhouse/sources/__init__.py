"""Readers and writers for CSV, Parquet table stores, relational databases and bulk-load files."""

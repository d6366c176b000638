"""Readers: Parquet tables, landed CSV files, archives, listings and payloads."""

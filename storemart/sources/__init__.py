"""Readers for Parquet tables, CSV files and JSON batch files, all with explicit schemas."""

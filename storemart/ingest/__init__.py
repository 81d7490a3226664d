"""Ingestion of CSV seeds, API polls and landed JSON batch files."""

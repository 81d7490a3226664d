"""Warehouse storage: per-layer schemas and tables with atomic commits."""

"""Incremental merges into the order fact table, and audits of the changes they miss."""

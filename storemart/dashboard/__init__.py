"""Metrics for the business dashboard and its data-quality page."""

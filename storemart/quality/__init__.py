"""Data checks, source freshness and profiling."""

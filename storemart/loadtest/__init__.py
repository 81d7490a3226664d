"""Synthetic raw data of any size, for load tests."""

"""Column expressions shared by all jobs: money, dates, tiers and deterministic random values."""

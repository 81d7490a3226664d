"""End-to-end pipelines that load data, build models and run data quality checks."""

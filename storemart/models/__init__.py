"""The star schema: staging views, intermediate tables, facts, dimensions and reports."""

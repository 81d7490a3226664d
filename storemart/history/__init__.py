"""Customer history: SCD Type 2 snapshots, point-in-time reads, drift and identity resolution."""

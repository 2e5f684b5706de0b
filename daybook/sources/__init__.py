"""Storage: landing zones, partitioned Parquet tables and shared scratch space."""

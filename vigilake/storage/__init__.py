"""Storage layer: Parquet tables under a root folder, and shared scratch space."""

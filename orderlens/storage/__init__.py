"""Storage layer: Parquet tables that support overwrite and merge, and shared scratch space."""

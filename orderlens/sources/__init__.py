"""Readers for the marketplace's exports: Parquet tables, full CSV exports and incremental CSV drops."""

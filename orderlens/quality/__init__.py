"""Data quality checks that surface problems in the exports that the warehouse would otherwise load silently."""

"""Marketplace order analytics on Apache Spark: builds a star schema and reports from raw exports."""

__version__ = "0.1.0"

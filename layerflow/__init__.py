"""Incremental Spark ELT for text and time series, with bronze, silver and gold Parquet layers."""

__version__ = "0.1.0"

"""Sinks: partitioned Parquet datasets and managed catalog tables."""

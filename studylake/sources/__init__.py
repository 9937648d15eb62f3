"""Data sources and sinks: inputs, Parquet tables and scratch storage."""

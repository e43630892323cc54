"""Idempotent table sinks on plain Parquet folders."""

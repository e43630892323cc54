"""End-to-end batch jobs that write tables: ingest and backfill."""

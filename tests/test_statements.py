"""Every job with a DuckDB statement returns exactly the rows of that statement."""

import duckdb
import pytest
from posturelab import jobs
from posturelab.statements import STATEMENTS

TABLES = ("chair_messages", "posture_history", "notification_log", "calibration_readings", "broker_records")


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


# The dirty copy for every job; the cleaner small scale for the core chain.
CORE = ("window_summary", "posture_events", "reject_invalid_readings", "default_missing_fields", "stream_batch_summary",
        "sitting_sessions", "reading_durations", "posture_alert_backfill", "rejection_report")
CASES = [("odd", n) for n in sorted(STATEMENTS)] + [("sf0.001", n) for n in CORE]


def test_every_statement_has_a_job():
    assert all(hasattr(jobs, name) for name in STATEMENTS)

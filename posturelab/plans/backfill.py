"""Recompute window summaries of stored messages and merge them into the stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from posturelab.config import DEFAULT_MQTT_TOPIC
from posturelab.operators.alerts import history_record, notification_record, outbox_rows
from posturelab.operators.summary import window_summary
from posturelab.plans.ingest import events_of, quarantine_of, stage_decoded_records
from posturelab.sinks.tables import InsertOnceTable, KeyedTable
from posturelab.sources.archive import HISTORY_SCHEMA, NOTIFICATION_SCHEMA, OUTBOX_SCHEMA

HISTORY_KEY = ("user_id", "start_time")


@dataclass
class BackfillTables:
    history: KeyedTable
    notifications: InsertOnceTable
    outbox: InsertOnceTable
    quarantine_path: str


def backfill_tables(spark: SparkSession, out_dir: str) -> BackfillTables:
    base = out_dir.rstrip("/")
    return BackfillTables(
        KeyedTable(spark, f"{base}/history", HISTORY_SCHEMA, HISTORY_KEY),
        InsertOnceTable(spark, f"{base}/notification_log", NOTIFICATION_SCHEMA, ("notification_id",)),
        InsertOnceTable(spark, f"{base}/outbox", OUTBOX_SCHEMA, ("notification_id", "channel")),
        f"{base}/quarantine",
    )


def seed_tables(tables: BackfillTables, history: DataFrame, notifications: DataFrame) -> None:
    """Copies the stored history and log into the managed tables (they stay as they are)."""
    tables.history.seed(history)
    tables.notifications.seed(notifications)


def posture_alert_backfill(
    spark: SparkSession,
    messages: DataFrame,
    tables: BackfillTables,
    run_id: int,
    mqtt_topic: str = DEFAULT_MQTT_TOPIC,
) -> DataFrame:
    """Merges the window summaries of ``messages`` into the tables; returns the merged history.

    Each run has its own quarantine folder, so runs over other periods keep theirs.

    Order: quarantine, history (a summary replaces the stored row of its key), then the
    notification log (new ids only) and the outbox.  Every write goes to the folder of
    ``run_id`` and replaces it, so a retried run converges, and a second run on the
    same input adds nothing.  The archive is decoded once into a staged table, and the
    summaries are computed once into a written table that all outputs read.
    """
    base = tables.history.path.rstrip("/")
    staged_path = f"{base}_records/run={run_id}"
    stage_decoded_records(messages).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)

    quarantine_of(staged).write.mode("overwrite").parquet(f"{tables.quarantine_path}/run={run_id}")
    summaries_path = f"{base}_summaries/run={run_id}"
    window_summary(events_of(staged)).write.mode("overwrite").parquet(summaries_path)
    summaries = spark.read.parquet(summaries_path)

    tables.history.write(history_record(summaries), run_id)
    notes = notification_record(summaries)
    tables.notifications.append(notes, run_id)
    tables.outbox.append(outbox_rows(notes, mqtt_topic), run_id)
    return tables.history.read()

"""Repairs of stored data: quarantined messages brought back, and the history rebuilt without known faults."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posturelab.config import CHANNELS, WINDOW_MS
from posturelab.functions import decode as D
from posturelab.functions.rules import classify
from posturelab.functions.timeutil import epoch_ms, floor_to
from posturelab.operators.alerts import history_record
from posturelab.operators.events import KEY, decode_messages
from posturelab.operators.quality import clock_fault
from posturelab.operators.recovery import nearest_users
from posturelab.operators.summary import dominant_of, merge_stats, posture_histogram, summarize, window_stats, window_summary
from posturelab.plans.backfill import HISTORY_KEY
from posturelab.plans.ingest import events_of, quarantine_of, stage_decoded_records
from posturelab.sinks.tables import KeyedTable, StepTable
from posturelab.sources.archive import EVENTS_SCHEMA, HISTORY_SCHEMA, distinct_records, user_or_default
from posturelab.workspace import stage

QUARANTINE_SCHEMA = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, user_id BIGINT, chair_id BIGINT, arrival_ms BIGINT, "
    "value STRING, reason STRING"
)


@dataclass
class ArchiveTables:
    """Posture events (a folder for each run), the quarantine as each run left it, and the history of windows."""

    events_path: str
    quarantine: StepTable
    history: KeyedTable

    def write_events(self, events: DataFrame, run_id: int) -> None:
        events.write.mode("overwrite").parquet(f"{self.events_path}/run={run_id}")

    def events(self, before: int | None = None) -> DataFrame:
        """All events, or those that runs before ``before`` have written."""
        rows = self.history.spark.read.schema(f"{EVENTS_SCHEMA}, run BIGINT").parquet(self.events_path)
        return (rows if before is None else rows.where(F.col("run") < before)).drop("run")

    def stored_history(self) -> DataFrame:
        return self.history.read().where("not removed").drop("removed")


def archive_tables(spark: SparkSession, out_dir: str) -> ArchiveTables:
    base = out_dir.rstrip("/")
    return ArchiveTables(
        f"{base}/events",
        StepTable(spark, f"{base}/quarantine", QUARANTINE_SCHEMA),
        KeyedTable(spark, f"{base}/history", f"{HISTORY_SCHEMA}, removed BOOLEAN", HISTORY_KEY),
    )


def fill_archive(messages: DataFrame, tables: ArchiveTables) -> None:
    """Run 0: writes the events, the quarantine and the history of the message archive."""
    staged = stage(stage_decoded_records(messages), "decoded-records")
    tables.write_events(events_of(staged), 0)
    tables.quarantine.write(staged.where("reason is not null").select(*KEY, "user_id", "chair_id", "arrival_ms", "value", "reason"), 0)
    tables.history.write(history_record(window_summary(tables.events())).withColumn("removed", F.lit(False)), 0)


def replay_quarantine(tables: ArchiveTables, run_id: int, window_ms: int = WINDOW_MS) -> DataFrame:
    """Brings back the messages refused for unknown fields alone, and corrects the windows they belong to.

    Field names now match in any case, and other fields are ignored.  What still can't be read stays in quarantine as
    ``bad_value``.  Runs are numbered from 1.  A run reads what earlier runs left and overwrites only its own folders, so
    that a repeated one changes nothing; the next run finds no more messages to bring back.

    Returns a row per corrected window: the readings brought back, the posture that won before (null if the window was
    empty) and the summary as it is now.
    """
    held = tables.quarantine.before(run_id)
    refused = held.where(F.col("reason") == D.UNKNOWN_FIELD).drop("reason")
    retried = stage(
        D.with_decode(refused, lenient=True).withColumnRenamed("time", "time_ms")
        .withColumn("posture_id", classify({c: F.col(c) for c in CHANNELS})),
        "retried-records",
    )
    rescued = events_of(retried)

    # Every window is counted once with and once without the rescued readings, in one aggregate that combines hot users
    # before its shuffle; picking out the windows first would take a join.
    old = tables.events(before=run_id).select("user_id", "time_ms", "posture_id", F.lit(False).alias("rescued"))
    both = old.unionByName(rescued.select("user_id", "time_ms", "posture_id", F.lit(True).alias("rescued")))
    before = ~F.col("rescued")
    counted = both.groupBy("user_id", floor_to(F.col("time_ms"), window_ms).alias("window_start_ms")).agg(
        F.count_if("rescued").alias("rescued"),
        posture_histogram(F.col("posture_id")).alias("counts"),
        posture_histogram(F.when(before, F.col("posture_id"))).alias("old_counts"),
        F.min("time_ms").alias("start_time"),
        F.max("time_ms").alias("end_time"),
        F.min(F.when(before, F.col("time_ms"))).alias("old_start_time"),
    ).where("rescued > 0")
    old_posture = F.when(F.col("old_start_time").isNotNull(), dominant_of(F.col("old_counts")))
    counted = counted.withColumn("old_posture_id", old_posture)
    windows = stage(
        summarize(counted, group=("user_id", "rescued", "old_posture_id", "old_start_time")), "corrected-windows"
    )

    tables.write_events(rescued, run_id)
    # A window that now starts earlier has a new key in the history; the record under the old one is withdrawn.
    moved = windows.where("old_start_time <> start_time").withColumn("start_time", F.col("old_start_time"))
    tables.history.write(
        history_record(windows).withColumn("removed", F.lit(False))
        .unionByName(history_record(moved).withColumn("removed", F.lit(True))),
        run_id,
    )
    still_held = retried.where("reason is not null").select(held.columns)
    tables.quarantine.write(held.where(F.col("reason") != D.UNKNOWN_FIELD).unionByName(still_held), run_id)
    return windows.select(
        "user_id", "window_start_ms", "rescued", "old_posture_id", "start_time", "end_time", "posture_id", "grade", "recommendation"
    )


def without_resent(readings: DataFrame, within_ms: int = 60_000) -> DataFrame:
    """Readings less those whose like arrived at most ``within_ms`` before, dropped or not.

    Readings are alike if the columns ``key``, ``body``, ``user_id`` and ``chair_id`` are equal, null matching null.
    Arrivals are gathered in slots of ``within_ms`` first: only the first of a slot can stay, and whether it does depends
    on the last one of the slot before.  A message sent without end thus takes one row a slot, combined before the
    shuffle, and copies of one record need no pass of their own.
    """
    like = ["key", "body", "user_id", "chair_id"]
    slots = readings.groupBy(*like, "time_ms", "posture_id", floor_to(epoch_ms(F.col("kafka_ts")), within_ms).alias("slot")).agg(
        F.min("kafka_ts").alias("first_arrival"), F.max("kafka_ts").alias("last_arrival")
    )
    previous = F.lag("last_arrival").over(Window.partitionBy(*like).orderBy("slot"))
    gap_us = F.unix_micros("first_arrival") - F.unix_micros("previous")
    return (
        slots.withColumn("previous", previous)
        .where(F.col("previous").isNull() | (gap_us > within_ms * 1000))
        .select("user_id", "chair_id", "time_ms", "posture_id", epoch_ms(F.col("first_arrival")).alias("arrival_ms"))
    )


def sound_time(time_ms: Column, arrival_ms: Column) -> Column:
    """The reading time; of a faulty clock, its value taken as seconds if that is sound, else the arrival time."""
    as_seconds = F.try_multiply(time_ms, F.lit(1000).cast("bigint"))
    return (
        F.when(clock_fault(time_ms, arrival_ms).isNull(), time_ms)
        .when(as_seconds.isNotNull() & clock_fault(as_seconds, arrival_ms).isNull(), as_seconds)
        .otherwise(arrival_ms)
    )


def repaired_posture_history(
    messages: DataFrame, history: KeyedTable, quarantine_path: str, run_id: int = 0, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Window summaries of the archive with resent messages dropped, wrong clocks set right and missing users filled in.

    They are written to ``history``, and rejected records with their reason to ``quarantine_path``.
    Returns the summaries with the number of their readings.
    """
    rejected = F.col("reason").isNotNull()
    decoded = stage(
        decode_messages(messages).select(
            *KEY, "kafka_ts", "key", "user_id", "chair_id", "time_ms", "reason",
            classify({c: F.col(c) for c in CHANNELS}).alias("posture_id"),
            F.when(rejected, F.col("value")).alias("value"),
            F.when(~rejected, F.unhex(F.sha2(F.col("value").cast("binary"), 256))).alias("body"),
        ),
        "decoded-records",
    )
    distinct_records(quarantine_of(decoded)).write.mode("overwrite").parquet(f"{quarantine_path}/run={run_id}")

    readings = stage(
        without_resent(decoded.where(~rejected)).withColumn("time_ms", sound_time(F.col("time_ms"), F.col("arrival_ms"))),
        "repaired-readings",
    )
    # Readings without a user are counted by chair and instant, so that each such pair joins its nearest user once.
    lost = window_stats(readings.where("user_id is null"), window_ms=1, group=("chair_id",)).withColumnRenamed("window_start_ms", "time_ms")
    found = lost.join(nearest_users(readings), ["chair_id", "time_ms"], "left").select(
        user_or_default("nearest.user_id").alias("user_id"), floor_to(F.col("time_ms"), window_ms).alias("window_start_ms"),
        "counts", "start_time", "end_time", "events",
    )
    known = window_stats(readings.where("user_id is not null"), window_ms)
    stats = merge_stats(known.unionByName(found)).withColumnRenamed("events", "readings")
    summaries = stage(summarize(stats, group=("user_id", "readings")), "repaired-summaries")
    history.write(history_record(summaries), run_id)
    return summaries.select(
        "user_id", "window_start_ms", "start_time", "end_time", "readings", "posture_id", "grade", "recommendation"
    )

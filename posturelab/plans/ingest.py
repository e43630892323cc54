"""Land the raw message archive as a table of posture events plus a quarantine table.

Landing is the production path for repeated analytics: the archive is parsed and
de-duplicated once, and every operator that takes events can then read the landed
table (:func:`posturelab.sources.archive.read_events`) with no JSON parse and no
de-duplication shuffle.  The table is partitioned by the UTC date of the reading, so
time-bounded reports prune partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posturelab.config import CHANNELS
from posturelab.functions.rules import classify, grade_of, recommendation_of
from posturelab.functions.timeutil import epoch_ms, instant_of, utc_date
from posturelab.operators.events import KEY, decode_messages
from posturelab.sources.archive import distinct_records, user_or_default

EVENT_COLUMNS = (
    "topic", "kafka_partition", "kafka_offset", "user_id", "chair_id", "time_ms", "event_time", "posture_id",
    "grade", "recommendation",
)


@dataclass
class IngestResult:
    events_path: str
    quarantine_path: str
    events: int
    rejected: int
    distinct_input: int


def stage_decoded_records(messages: DataFrame) -> DataFrame:
    """Each distinct record once, decoded: the classified reading, or the stored body and the reason.

    One parse and one de-duplication feed both the events and the quarantine.
    Bodies are kept only for rejected records, so the shuffle stays narrow.
    """
    decoded = decode_messages(messages).select(
        *KEY,
        "user_id",
        "chair_id",
        "time_ms",
        classify({c: F.col(c) for c in CHANNELS}).alias("posture_id"),
        epoch_ms(F.col("kafka_ts")).alias("arrival_ms"),
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "reason",
    )
    return distinct_records(decoded)


def events_of(staged: DataFrame) -> DataFrame:
    """Posture events (with arrival time and reading date) from staged records."""
    return staged.where(F.col("reason").isNull()).select(
        *KEY,
        user_or_default("user_id").alias("user_id"),
        user_or_default("chair_id").alias("chair_id"),
        "time_ms",
        instant_of(F.col("time_ms")).alias("event_time"),
        "posture_id",
        grade_of(F.col("posture_id")).alias("grade"),
        recommendation_of(F.col("posture_id")).alias("recommendation"),
        "arrival_ms",
        utc_date(F.col("time_ms")).alias("event_date"),
    )


def quarantine_of(staged: DataFrame) -> DataFrame:
    """Rejected records: id, user as stored, body as stored and the reason."""
    return staged.where(F.col("reason").isNotNull()).select(*KEY, "user_id", "value", "reason")


def posture_event_ingest(spark: SparkSession, messages: DataFrame, out_dir: str) -> IngestResult:
    """Writes ``events`` and ``quarantine`` tables under ``out_dir`` and checks their counts.

    The staged records are written once and both outputs read them.  Every table is
    written with overwrite, so running the job again on the same input leaves them
    unchanged.  Events are gathered by date before they are written, with large dates split,
    so that a date has few files.
    """
    base = out_dir.rstrip("/")
    stage_path = f"{base}/_records"
    stage_decoded_records(messages).write.mode("overwrite").parquet(stage_path)
    records = spark.read.parquet(stage_path)

    events_path, quarantine_path = f"{base}/events", f"{base}/quarantine"
    events_of(records).hint("rebalance", F.col("event_date")).write.mode("overwrite").partitionBy("event_date").parquet(events_path)
    quarantine_of(records).write.mode("overwrite").parquet(quarantine_path)

    n_events = spark.read.parquet(events_path).count()
    n_rejected = spark.read.parquet(quarantine_path).count()
    n_input = records.count()
    if n_events + n_rejected != n_input:
        raise RuntimeError(
            f"ingest check failed: {n_events} events + {n_rejected} rejected != {n_input} distinct records"
        )
    return IngestResult(events_path, quarantine_path, n_events, n_rejected, n_input)

"""The streaming alert job and its stream-side companions.

The summary job reads the telemetry topic (or a file replay with the same columns),
decodes and classifies every record once, and keeps one aggregation state per
``(user, arrival batch)``: posture counters, first and last reading time.  It runs in
update mode, so a batch split over several micro-batches (or replayed out of
order) still ends with the summary of all its records.  Each micro-batch's updated
summaries are persisted once and fanned out by ``foreachBatch``: first the summary
(history) table, then the notification log and the outbox.  Every output is a
:class:`~posturelab.sinks.tables.KeyedTable` written to the folder of the
micro-batch id, so a retried or repeated micro-batch replaces its own rows, and the
checkpoint makes a restart resume after the last committed offsets.

A record may still change an earlier batch, its start time included.  So each micro-batch first compares
the history before and after its summaries, and writes what differs: the posture history keyed by user and start time, in
which withdrawn records are marked as removed, and a table of changes for readers that follow it.

Updated summaries that stop alerting write a row without a notification id, which
withdraws their earlier alert rows from the resolved log and outbox.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posturelab.config import ALERT_TITLE, CHANNELS, DEFAULT_MQTT_TOPIC, PUSH_TOPIC, WINDOW_MS
from posturelab.functions.records import history_columns, mqtt_payload, notification_id, push_payload
from posturelab.functions.rules import classify, grade_of, is_alert, recommendation_of
from posturelab.functions.timeutil import epoch_ms, floor_to, utc_date
from posturelab.operators.events import KEY, accepted, decode_messages, rejected
from posturelab.operators.summary import counts_from_stats, dominant_of, merge_stats, posture_histogram, preview_from_stats, window_stats
from posturelab.sinks.tables import KeyedTable, StepTable
from posturelab.sources.archive import HISTORY_SCHEMA, MESSAGE_SCHEMA, topic_messages, user_or_default

SUMMARY_SCHEMA = (
    "user_id BIGINT, batch_start_ms BIGINT, start_time BIGINT, end_time BIGINT, posture_id INT, "
    "grade STRING, recommendation STRING, counts ARRAY<BIGINT>, events BIGINT"
)
ALERT_SCHEMA = (
    "user_id BIGINT, batch_start_ms BIGINT, notification_id STRING, start_time BIGINT, end_time BIGINT, "
    "grade STRING, posture_id STRING, recommendation STRING"
)
#: The stored history; removed records stay as a mark that hides their earlier versions.
KEPT_SCHEMA = f"{HISTORY_SCHEMA}, removed BOOLEAN"
CHANGE_SCHEMA = (
    "step INT, user_id BIGINT, start_time BIGINT, change STRING, end_time BIGINT, grade STRING, posture_id STRING, recommendation STRING"
)
PREVIEW_SCHEMA = "user_id BIGINT, batch_start_ms BIGINT, rank INT, posture_id INT, n BIGINT"
OUTBOX_ROW_SCHEMA = (
    "user_id BIGINT, batch_start_ms BIGINT, channel STRING, notification_id STRING, topic STRING, payload STRING"
)
BATCH_KEY = ("user_id", "batch_start_ms")
_RECORD = "topic STRING, kafka_partition INT, kafka_offset BIGINT"
REJECTION_SCHEMA = f"{_RECORD}, kafka_ts TIMESTAMP, user_id BIGINT, value STRING, reason STRING"
LATE_SCHEMA = f"{_RECORD}, user_id BIGINT, time_ms BIGINT, arrival_ms BIGINT, lag_ms BIGINT"
WINDOW_SCHEMA = (
    "user_id BIGINT, window_start_ms BIGINT, start_time BIGINT, end_time BIGINT, posture_id INT, grade STRING, recommendation STRING, "
    "readings BIGINT"
)
LEFT_OUT_SCHEMA = f"{_RECORD}, user_id BIGINT, time_ms BIGINT, arrival_ms BIGINT, posture_id INT, reason STRING"
#: Windows still open; the row without a user has the time that the stream has reached, as its window.
OPEN_WINDOW_SCHEMA = "user_id BIGINT, window_start_ms BIGINT, counts ARRAY<BIGINT>, start_time BIGINT, end_time BIGINT, events BIGINT"
SESSION_SCHEMA = "user_id BIGINT, session_start_ms BIGINT, session_end_ms BIGINT, readings BIGINT, posture_id INT"


# ---------------------------------------------------------------- sources


def message_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                   max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Replay of archive files as a stream, with the declared message schema.

    A micro-batch reads at most ``max_files_per_trigger`` files, so a long archive is worked through in portions.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         max_offsets_per_trigger: int | None = None, starting_offsets: str = "earliest",
                         options: dict[str, str] | None = None) -> DataFrame:
    """The live topic as a stream with the archive's columns.

    Needs the Spark Kafka connector on the classpath.  The gateway's user and chair
    ids travel as the record headers ``user-id`` and ``chair-id``.  To decode on more
    tasks than the topic has partitions, pass ``{"minPartitions": "<n>"}`` in
    ``options``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()

    return topic_messages(
        raw.withColumnsRenamed({"partition": "kafka_partition", "offset": "kafka_offset", "timestamp": "kafka_ts"})
    )


# ---------------------------------------------------------------- stream transforms


def stream_events(messages: DataFrame, dedupe_records: bool = True, arrival_delay: str | None = None) -> DataFrame:
    """Narrow accepted events of a message stream (each record once when ``dedupe_records``).

    Broker records arrive once; archive replays may repeat a record, which the
    streaming de-duplication removes.  Without ``arrival_delay`` it keeps one state
    entry per record id for good.  With it, the stream gets a watermark on arrival
    time and copies are removed within that delay only, so the state stays bounded.
    """
    rows = accepted(decode_messages(messages)).select(
        *KEY,
        user_or_default("user_id").alias("user_id"),
        "time_ms",
        classify({c: F.col(c) for c in CHANNELS}).alias("posture_id"),
        epoch_ms(F.col("kafka_ts")).alias("arrival_ms"),
        "kafka_ts",
    )
    if arrival_delay:
        rows = rows.withWatermark("kafka_ts", arrival_delay)
        return rows.dropDuplicatesWithinWatermark(list(KEY)) if dedupe_records else rows
    return rows.dropDuplicates(list(KEY)) if dedupe_records else rows


def arrival_batch_state(events: DataFrame, batch_ms: int = WINDOW_MS) -> DataFrame:
    """Streaming aggregate per (user, arrival batch): counters, first and last reading time.

    When :func:`stream_events` set a watermark on arrival time, the state of batches
    older than the delay is dropped, and later records of such a batch are dropped
    too.  Without a watermark the result does not depend on how the input is cut or
    ordered.
    """
    # A tumbling window over the arrival instant starts at the arrival time rounded
    # down to the batch length; grouping by it lets the watermark evict old batches.
    batch = F.window("kafka_ts", f"{batch_ms} milliseconds")
    stats = events.groupBy("user_id", batch.alias("batch")).agg(
        posture_histogram(F.col("posture_id")).alias("counts"),
        F.min("time_ms").alias("start_time"),
        F.max("time_ms").alias("end_time"),
        F.count(F.lit(1)).alias("events"),
    )
    return stats.select(
        "user_id", epoch_ms(F.col("batch.start")).alias("batch_start_ms"), "counts", "start_time", "end_time", "events"
    )


# ---------------------------------------------------------------- the alert job


@dataclass
class AlertStreamTables:
    summaries: KeyedTable
    alerts: KeyedTable
    outbox: KeyedTable
    quarantine_path: str
    checkpoint_dir: str
    preview: KeyedTable
    history: KeyedTable
    changes: KeyedTable


def alert_stream_tables(spark: SparkSession, out_dir: str) -> AlertStreamTables:
    base = out_dir.rstrip("/")
    return AlertStreamTables(
        KeyedTable(spark, f"{base}/summaries", SUMMARY_SCHEMA, BATCH_KEY),
        KeyedTable(spark, f"{base}/notification_log", ALERT_SCHEMA, BATCH_KEY),
        KeyedTable(spark, f"{base}/outbox", OUTBOX_ROW_SCHEMA, BATCH_KEY + ("channel",)),
        f"{base}/quarantine",
        f"{base}/_checkpoints",
        KeyedTable(spark, f"{base}/counts_preview", PREVIEW_SCHEMA, BATCH_KEY + ("rank",)),
        KeyedTable(spark, f"{base}/history", KEPT_SCHEMA, ("user_id", "start_time")),
        KeyedTable(spark, f"{base}/history_changes", CHANGE_SCHEMA, ("step", "user_id", "start_time")),
    )


def _history_changes(tables: AlertStreamTables, updated: DataFrame, batch_id: int) -> DataFrame:
    """How the summaries ``updated`` by a micro-batch change the history: one row for each key whose record differs.

    Of the summaries that share a user and start time, the one of the latest arrival batch is the record; a row stored
    before the stream began counts as earlier than all of them.
    """
    record = [*history_columns(), "batch_start_ms"]
    known = tables.summaries.read(before=batch_id).join(updated.select("user_id").distinct(), "user_id", "left_semi")
    renewed = updated.select(*BATCH_KEY, F.lit(True).alias("renewed"))
    known = known.join(renewed, list(BATCH_KEY), "left").select(*record, F.lit(True).alias("was"), F.col("renewed").isNull().alias("stays"))
    stored = tables.history.seeded().select(*history_columns(), F.lit(-(2**63)).alias("batch_start_ms"), F.lit(True).alias("was"), F.lit(True).alias("stays"))
    rows = updated.select(*record, F.lit(False).alias("was"), F.lit(True).alias("stays")).unionByName(known).unionByName(stored)
    value = F.struct("end_time", "grade", "posture_id", "recommendation")
    sides = rows.groupBy("user_id", "start_time").agg(
        F.max_by(F.when(F.col("was"), value), F.when(F.col("was"), F.col("batch_start_ms"))).alias("before"),
        F.max_by(F.when(F.col("stays"), value), F.when(F.col("stays"), F.col("batch_start_ms"))).alias("after"),
    )
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    shown = F.coalesce("after", "before")
    return sides.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        F.lit(batch_id + 1).cast("int").alias("step"), "user_id", "start_time", change.alias("change"),
        *[shown[c].alias(c) for c in ("end_time", "grade", "posture_id", "recommendation")],
    )


def _fan_out(tables: AlertStreamTables, mqtt_topic: str, title: str, preview_k: int | None = None, keep_history: bool = True):
    def write(stats: DataFrame, batch_id: int) -> None:
        summaries = stats.select(*BATCH_KEY, "start_time", "end_time", "counts", "events", *_labels())
        summaries.persist()
        try:
            if keep_history:
                changes = _history_changes(tables, summaries, batch_id).persist()
                tables.history.write(changes.withColumn("removed", F.col("change") == "removed"), batch_id)
                tables.changes.write(changes, batch_id)
                changes.unpersist()
            tables.summaries.write(summaries, batch_id)
            alert = is_alert(F.col("grade"))
            nid = notification_id(
                [F.col("user_id"), F.col("start_time"), F.col("end_time"), F.col("posture_id"), F.col("batch_start_ms")]
            )
            alerts = summaries.select(
                *BATCH_KEY, F.when(alert, nid).alias("notification_id"), *history_columns()
            )
            tables.alerts.write(alerts, batch_id)
            push = alerts.select(
                *BATCH_KEY,
                F.lit("push").alias("channel"),
                "notification_id",
                F.lit(PUSH_TOPIC).alias("topic"),
                F.when(F.col("notification_id").isNotNull(), push_payload(F.col("recommendation"), PUSH_TOPIC, title)).alias("payload"),
            )
            mqtt = alerts.select(
                *BATCH_KEY,
                F.lit("mqtt").alias("channel"),
                "notification_id",
                F.lit(mqtt_topic).alias("topic"),
                F.when(F.col("notification_id").isNotNull(), mqtt_payload(F.col("recommendation"), title)).alias("payload"),
            )
            tables.outbox.write(push.unionByName(mqtt), batch_id)
            if preview_k:
                # The operator's console: top posture counts of every batch updated now.
                tables.preview.write(preview_from_stats(summaries, preview_k, "batch_start_ms"), batch_id)
        finally:
            summaries.unpersist()

    return write


def _labels():
    pid = dominant_of(F.col("counts"))
    return [pid.alias("posture_id"), grade_of(pid).alias("grade"), recommendation_of(pid).alias("recommendation")]


def run_alert_stream(
    spark: SparkSession,
    messages: DataFrame,
    tables: AlertStreamTables,
    mqtt_topic: str = DEFAULT_MQTT_TOPIC,
    title: str = ALERT_TITLE,
    dedupe_records: bool = True,
    arrival_delay: str | None = None,
    processing_time: str | None = None,
    quarantine: bool = True,
    preview_k: int | None = None,
    keep_history: bool = True,
):
    """Starts the alert job (and the quarantine stream); with no ``processing_time`` it
    processes what is available, then stops.  Returns the started queries.

    ``keep_history`` maintains the posture history and its changes, which compares each micro-batch with the earlier
    summaries of its users.  Rows stored before the first run (``tables.history.seed``) are part of the history.
    """
    state = arrival_batch_state(stream_events(messages, dedupe_records, arrival_delay))
    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(_fan_out(tables, mqtt_topic, title, preview_k, keep_history))
        .option("checkpointLocation", f"{tables.checkpoint_dir}/summaries")
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    queries = [writer.start()]
    if quarantine:
        queries.append(run_rejection_stream(messages, tables.quarantine_path, f"{tables.checkpoint_dir}/quarantine",
                                            dedupe_records, processing_time, arrival_delay))
    if not processing_time:
        for q in queries:
            q.awaitTermination()
    return queries


def compact_tables(tables: AlertStreamTables) -> None:
    """Snapshots every output table, so readers stop re-reading old micro-batch folders.

    Safe to run beside the stream: a snapshot covers the batches written when it starts,
    and later batches are read on top of it.
    """
    for table in (tables.summaries, tables.alerts, tables.outbox, tables.preview, tables.changes):
        table.compact()


# ---------------------------------------------------------------- resolved views


def current_summaries(tables: AlertStreamTables) -> DataFrame:
    """Latest summary of every (user, arrival batch)."""
    return tables.summaries.read()


def batch_summaries(tables: AlertStreamTables) -> DataFrame:
    return current_summaries(tables).select(
        *BATCH_KEY, "start_time", "end_time", "posture_id", "grade", "recommendation"
    )


def batch_posture_counts(tables: AlertStreamTables) -> DataFrame:
    return counts_from_stats(current_summaries(tables), window_col="batch_start_ms")


def counts_preview(tables: AlertStreamTables) -> DataFrame:
    """Top posture counts of every (user, arrival batch), as last written (needs ``preview_k``).

    Counts of a batch only grow, so a later write of a batch has at least as many
    ranks as an earlier one and replaces every one of them.
    """
    return tables.preview.read()


def notification_log(tables: AlertStreamTables) -> DataFrame:
    """Alerts of the latest summaries: notification_id, batch start and the history columns."""
    return (
        tables.alerts.read()
        .where(F.col("notification_id").isNotNull())
        .select("notification_id", "user_id", "batch_start_ms", "start_time", "end_time", "grade", "posture_id",
                "recommendation")
    )


def outbox(tables: AlertStreamTables) -> DataFrame:
    return tables.outbox.read().where(F.col("notification_id").isNotNull()).select(
        "notification_id", "channel", "topic", "payload"
    )


def history(tables: AlertStreamTables) -> DataFrame:
    """The posture history as the stream keeps it: one record per user and start time."""
    return tables.history.read().where(~F.col("removed")).drop("removed")


def history_changes(tables: AlertStreamTables) -> DataFrame:
    """Records added, changed or removed by each step of the stream; applied in order they give the history."""
    return tables.changes.read()


def current_posture(tables: AlertStreamTables) -> DataFrame:
    """Per user, the summary of the most recent arrival batch."""
    latest = F.max_by(F.struct("batch_start_ms", "start_time", "end_time", "posture_id", "grade"), F.col("batch_start_ms"))
    return current_summaries(tables).groupBy("user_id").agg(latest.alias("r")).select(
        "user_id", "r.batch_start_ms", "r.start_time", "r.end_time", "r.posture_id", "r.grade"
    )


def alert_counts_daily(tables: AlertStreamTables) -> DataFrame:
    """Per user and UTC day of the arrival batch: summaries and alerts among them."""
    return current_summaries(tables).groupBy("user_id", utc_date(F.col("batch_start_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("batches"), F.count_if(is_alert(F.col("grade"))).alias("alerts")
    )


# ---------------------------------------------------------------- companion streams


def run_rejection_stream(messages: DataFrame, out_path: str, checkpoint_dir: str, dedupe_records: bool = True,
                         processing_time: str | None = None, arrival_delay: str | None = None):
    """Quarantine stream: rejected records with their reason, appended to a Parquet table.

    The file sink commits each micro-batch exactly once through its own log.
    ``arrival_delay`` bounds the de-duplication state as in :func:`stream_events`.
    """
    rows = rejected(decode_messages(messages)).select(*KEY, "kafka_ts", "user_id", "value", "reason")
    if dedupe_records and arrival_delay:
        rows = rows.withWatermark("kafka_ts", arrival_delay).dropDuplicatesWithinWatermark(list(KEY))
    elif dedupe_records:
        rows = rows.dropDuplicates(list(KEY))
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start(out_path)


def run_late_reading_stream(messages: DataFrame, out_path: str, checkpoint_dir: str, window_ms: int = WINDOW_MS,
                            delay_ms: int = WINDOW_MS, dedupe_records: bool = True, processing_time: str | None = None,
                            arrival_delay: str | None = None):
    """Readings arriving after their reading-time window closed under ``delay_ms``, as a stream."""
    events = stream_events(messages, dedupe_records, arrival_delay)
    late = F.col("arrival_ms") >= F.try_add(floor_to(F.col("time_ms"), window_ms), F.lit(window_ms + delay_ms).cast("bigint"))
    rows = events.where(late).select(
        *KEY, "user_id", "time_ms", "arrival_ms", F.try_subtract(F.col("arrival_ms"), F.col("time_ms")).alias("lag_ms")
    )
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start(out_path)


def _timely(max_ahead_ms: int) -> F.Column:
    """Whether a reading's time can drive the watermark of reading times: not far ahead of its arrival, and an instant."""
    ahead = F.try_subtract(F.col("time_ms"), F.lit(max_ahead_ms).cast("bigint")) > F.col("arrival_ms")
    instant = F.col("time_ms").between(-9_000_000_000_000_000, 9_000_000_000_000_000)
    return instant & ~F.coalesce(ahead, F.lit(False))


def _event_time_stream(messages: DataFrame, max_ahead_ms: int, dedupe_records: bool) -> DataFrame:
    """Events with a usable reading instant.  Readings timed more than ``max_ahead_ms``
    after their arrival come from faulty clocks; they would push the shared watermark
    forward and make every other user's data late, so :func:`run_set_aside_stream` takes them."""
    events = stream_events(messages, dedupe_records)
    return events.where(_timely(max_ahead_ms)).withColumn("event_time", F.timestamp_millis(F.col("time_ms")))


def run_set_aside_stream(messages: DataFrame, out_path: str, checkpoint_dir: str, max_ahead_ms: int = 60_000,
                         dedupe_records: bool = True, processing_time: str | None = None):
    """Accepted readings that the window and session streams leave out because of their time, appended to a table."""
    rows = stream_events(messages, dedupe_records).where(~_timely(max_ahead_ms)).select(
        *KEY, "user_id", "time_ms", "arrival_ms", "posture_id"
    )
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start(out_path)


@dataclass
class WindowTables:
    """What the stream of reading-time windows writes; every accepted reading is in one of the three."""

    folder: str
    open: StepTable

    @property
    def closed_path(self) -> str:
        return f"{self.folder}/summaries"

    @property
    def left_out_path(self) -> str:
        """Readings timed ahead of their arrival (``ahead``), and those whose window was closed (``late``)."""
        return f"{self.folder}/left_out"


def window_tables(spark: SparkSession, out_dir: str) -> WindowTables:
    base = out_dir.rstrip("/")
    return WindowTables(base, StepTable(spark, f"{base}/_open", OPEN_WINDOW_SCHEMA))


def run_window_summary_stream(messages: DataFrame, tables: WindowTables, window_ms: int = WINDOW_MS, delay_ms: int = WINDOW_MS,
                              max_ahead_ms: int = 60_000, dedupe_records: bool = True, processing_time: str | None = None):
    """Reading-time window summaries, each written once its window closes.

    A window closes when a reading timed ``delay_ms`` after its end has come.  Spark's own watermark would drop later
    readings of closed windows; here they are written to a table, as are those timed more than ``max_ahead_ms`` after
    their arrival.  :func:`window_summaries` also gives the windows still open.
    """
    ends = F.col("window_start_ms") + window_ms

    def step(events: DataFrame, batch_id: int) -> None:
        open_before = tables.open.before(batch_id)
        clock = open_before.where("user_id is null").first()
        reached = clock["window_start_ms"] if clock else -(2**62)
        rows = events.withColumn("window_start_ms", floor_to(F.col("time_ms"), window_ms)).persist()
        try:
            timely = _timely(max_ahead_ms)
            reason = F.when(~timely, "ahead").when(ends <= reached, "late")
            left_out = rows.withColumn("reason", reason).where("reason is not null")
            left_out.select(*KEY, "user_id", "time_ms", "arrival_ms", "posture_id", "reason").write.mode("overwrite").parquet(f"{tables.left_out_path}/batch={batch_id}")
            newest = rows.where(timely).agg(F.max("time_ms").alias("t")).first()["t"]
            now_reached = reached if newest is None else max(reached, newest - delay_ms)
            fresh = window_stats(rows.where(reason.isNull()), window_ms).select(*open_before.columns)
            known = merge_stats(open_before.where("user_id is not null").where(ends > reached).union(fresh))
            mark = events.sparkSession.createDataFrame([(None, now_reached, None, None, None, None)], OPEN_WINDOW_SCHEMA)
            known = tables.open.write(known.select(*mark.columns).union(mark), batch_id).where("user_id is not null")
            _window_rows(known.where(ends <= now_reached)).write.mode("overwrite").parquet(f"{tables.closed_path}/batch={batch_id}")
        finally:
            rows.unpersist()
        tables.open.forget(batch_id)

    writer = stream_events(messages, dedupe_records).writeStream.foreachBatch(step).option("checkpointLocation", f"{tables.folder}/_checkpoint")
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _window_rows(stats: DataFrame) -> DataFrame:
    return stats.select("user_id", "window_start_ms", "start_time", "end_time", *_labels(), F.col("events").alias("readings"))


def window_summaries(tables: WindowTables, with_open: bool = False) -> DataFrame:
    """Summaries of the closed windows; ``with_open`` adds those still open, as they would be if the input ended here."""
    spark = tables.open.spark
    closed = spark.read.schema(WINDOW_SCHEMA).parquet(f"{tables.closed_path}/batch=*")
    if not with_open:
        return closed
    waiting = _window_rows(tables.open.latest().where("user_id is not null"))
    # The last version of the open windows still has those that its own step closed.
    return closed.union(waiting.join(closed, ["user_id", "window_start_ms"], "left_anti"))


def run_sitting_session_stream(messages: DataFrame, out_path: str, checkpoint_dir: str, gap: str = "5 minutes",
                               delay: str = "5 minutes", max_ahead_ms: int = 60_000, not_sitting_id: int = 8,
                               dedupe_records: bool = True, processing_time: str | None = None):
    """Sitting sessions by reading-time session windows, each emitted once it closes."""
    events = (
        _event_time_stream(messages, max_ahead_ms, dedupe_records)
        .where(F.col("posture_id") != F.lit(not_sitting_id))
        .withWatermark("event_time", delay)
    )
    sessions = events.groupBy("user_id", F.session_window("event_time", gap).alias("s")).agg(
        F.min("time_ms").alias("session_start_ms"),
        F.max("time_ms").alias("session_end_ms"),
        F.count(F.lit(1)).alias("readings"),
        posture_histogram(F.col("posture_id")).alias("counts"),
    )
    rows = sessions.select(
        "user_id", "session_start_ms", "session_end_ms", "readings", dominant_of(F.col("counts")).alias("posture_id")
    )
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start(out_path)

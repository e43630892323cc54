"""The live job: alerts and archive of the broker topic.

Each user's readings are summarised per arrival batch.  A batch is over when every partition of the topic has been read
past its end; only then is it summarised, once.  So it raises at most one alert, which is never changed,
and none is lost when the job catches up on a backlog, where one partition may be hours ahead of another.
Between triggers the job keeps the batches still open, how far each partition has been read, and whom it
has messaged of late.

    python -m posturelab.streaming.live SERVERS TOPIC OUT_DIR [--trigger "30 seconds"] [--option NAME=VALUE]

starts the job on a Kafka topic (the Spark Kafka connector must be on the classpath).  ``OUT_DIR``, a
folder that all executors share, gets the history, the notification log, the outbox, the quarantine, the
message archive and the checkpoints; the same command resumes from them.
"""

from __future__ import annotations

import argparse
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posturelab.config import ALERT_TITLE, CHANNELS, DEFAULT_MQTT_TOPIC, WINDOW_MS
from posturelab.functions.records import HISTORY_COLUMNS, history_columns
from posturelab.functions.rules import classify
from posturelab.functions.timeutil import epoch_ms, floor_to
from posturelab.operators.alerts import notification_record, outbox_rows, sent_after
from posturelab.operators.events import decode_messages
from posturelab.operators.summary import merge_stats, posture_histogram, summarize
from posturelab.sinks.tables import KeyedTable, StepTable
from posturelab.sources.archive import HISTORY_SCHEMA, NOTIFICATION_SCHEMA, OUTBOX_SCHEMA, TOPIC_SCHEMA, topic_messages, user_or_default
from posturelab.streaming.alerts import BATCH_KEY, kafka_message_stream, run_rejection_stream

#: How far arrival times may go back within a topic partition.
PARTITION_LAG_MS = 60_000
#: A partition that has delivered nothing for so long no longer holds up the others.
IDLE_MS = 600_000

OPEN_SCHEMA = "user_id BIGINT, batch_start_ms BIGINT, counts ARRAY<BIGINT>, start_time BIGINT, end_time BIGINT, events BIGINT"
ARRIVED_SCHEMA = f"topic STRING, kafka_partition INT, newest_ms BIGINT, {OPEN_SCHEMA}"
#: The row without a topic has the time up to which batches are closed.
PROGRESS_SCHEMA = "topic STRING, kafka_partition INT, newest_ms BIGINT, heard_ms BIGINT"
SENT_SCHEMA = "user_id BIGINT, batch_start_ms BIGINT"


@dataclass
class LiveTables:
    history: KeyedTable
    notifications: KeyedTable
    outbox: KeyedTable
    #: Readings that came after their batch was closed, summed up by user and batch.
    late: KeyedTable
    arrived: StepTable
    open: StepTable
    progress: StepTable
    sent: StepTable
    folder: str

    @property
    def quarantine_path(self) -> str:
        return f"{self.folder}/quarantine"

    @property
    def archive_path(self) -> str:
        return f"{self.folder}/chair_messages.parquet"

    @property
    def end_marks_path(self) -> str:
        return f"{self.folder}/end_marks"

    def checkpoint(self, query: str) -> str:
        return f"{self.folder}/_checkpoints/{query}"


def live_tables(spark: SparkSession, out_dir: str) -> LiveTables:
    base = out_dir.rstrip("/")
    return LiveTables(
        KeyedTable(spark, f"{base}/history", f"{HISTORY_SCHEMA}, batch_start_ms BIGINT", ("user_id", "start_time"), ("batch_start_ms",)),
        KeyedTable(spark, f"{base}/notification_log", f"{NOTIFICATION_SCHEMA}, batch_start_ms BIGINT, sent BOOLEAN", ("notification_id",)),
        KeyedTable(spark, f"{base}/outbox", OUTBOX_SCHEMA, ("notification_id", "channel")),
        KeyedTable(spark, f"{base}/late_readings", OPEN_SCHEMA, ("user_id", "batch_start_ms")),
        StepTable(spark, f"{base}/_state/arrived", ARRIVED_SCHEMA),
        StepTable(spark, f"{base}/_state/open", OPEN_SCHEMA),
        StepTable(spark, f"{base}/_state/progress", PROGRESS_SCHEMA),
        StepTable(spark, f"{base}/_state/sent", SENT_SCHEMA),
        base,
    )


def topic_replay(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored broker records, headers included, as a stream of messages."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return topic_messages(reader.parquet(path))


def _start(writer, checkpoint: str, trigger: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def run_archive(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None):
    """Lands every record of the topic once, in the layout of the message archive."""
    return _start(messages.writeStream.format("parquet").option("path", path), checkpoint, trigger)


def _arrivals(messages: DataFrame) -> DataFrame:
    """Every record with its place and arrival; rejected ones have no user and no posture, but they show progress."""
    decoded = decode_messages(messages)
    taken = F.col("reason").isNull()
    return decoded.select(
        "topic", "kafka_partition", "kafka_ts", "time_ms",
        F.when(taken, user_or_default("user_id")).alias("user_id"),
        F.when(taken, classify({c: F.col(c) for c in CHANNELS})).alias("posture_id"),
    )


@dataclass
class _Step:
    """One trigger of the alert query."""

    tables: LiveTables
    lag_ms: int
    cooldown_ms: int | None
    partitions: int
    idle_ms: int | None
    mqtt_topic: str
    title: str

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        tables, batch = self.tables, floor_to(epoch_ms(F.col("kafka_ts")), WINDOW_MS)
        # The records are read once; all else works on their sums by partition, user and batch.
        arrived = tables.arrived.write(
            rows.groupBy("topic", "kafka_partition", "user_id", batch.alias("batch_start_ms"))
            .agg(
                F.max(epoch_ms(F.col("kafka_ts"))).alias("newest_ms"), posture_histogram(F.col("posture_id")).alias("counts"),
                F.min("time_ms").alias("start_time"), F.max("time_ms").alias("end_time"), F.count("posture_id").alias("events"),
            )
            .select(*[c.split()[0] for c in ARRIVED_SCHEMA.split(", ")]),
            batch_id,
        )
        closed_ms, now_closed_ms, earliest_ms = self._progress(arrived, batch_id)
        ends = F.col("batch_start_ms") + WINDOW_MS
        readings = arrived.where("user_id is not null").drop("topic", "kafka_partition", "newest_ms")
        known = tables.open.before(batch_id).union(readings).where(ends > closed_ms)
        batches = tables.open.write(merge_stats(known, "batch_start_ms"), batch_id)
        if earliest_ms + WINDOW_MS <= closed_ms:
            tables.late.write(merge_stats(readings.where(ends <= closed_ms), "batch_start_ms"), batch_id)
        if now_closed_ms > closed_ms:
            self._summarise(batches.where(ends <= now_closed_ms), now_closed_ms, batch_id)
        else:
            tables.sent.write(tables.sent.before(batch_id), batch_id)
        for table in (tables.arrived, tables.open, tables.progress, tables.sent):
            table.forget(batch_id)

    def _progress(self, arrived: DataFrame, batch_id: int) -> tuple[int, int, int]:
        """Notes how far each partition has been read.

        Returns up to when batches were closed before and are now, and the earliest batch that records came for.
        """
        now = int(time.time() * 1000)
        known = {(r["topic"], r["kafka_partition"]): (r["newest_ms"], r["heard_ms"]) for r in self.tables.progress.before(batch_id).collect()}
        closed_ms = known.pop((None, None), (-(2**62), 0))[0]
        ended_ms, earliest_ms = closed_ms, 2**62
        heard = arrived.groupBy("topic", "kafka_partition").agg(F.max("newest_ms").alias("newest"), F.min("batch_start_ms").alias("earliest"))
        for row in heard.collect():
            place, newest = (row["topic"], row["kafka_partition"]), row["newest"]
            if place == (None, None):
                ended_ms = newest  # an end mark
            else:
                known[place] = max(newest, known.get(place, (newest,))[0]), now
                earliest_ms = min(earliest_ms, row["earliest"])
        active = [newest for newest, heard in known.values() if self.idle_ms is None or now - heard <= self.idle_ms]
        passed_ms = min(active) - self.lag_ms if active and len(known) >= self.partitions else closed_ms
        now_closed_ms = max(closed_ms, ended_ms, passed_ms)
        rows = [(*place, *state) for place, state in known.items()] + [(None, None, now_closed_ms, now)]
        self.tables.progress.write(arrived.sparkSession.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1), batch_id)
        return closed_ms, now_closed_ms, earliest_ms

    def _summarise(self, closed: DataFrame, closed_ms: int, batch_id: int) -> None:
        tables = self.tables
        summaries = summarize(closed, window_col="batch_start_ms")
        latest = F.max_by(F.struct("end_time", "grade", "posture_id", "recommendation", "batch_start_ms"), "batch_start_ms")
        records = summaries.select(*history_columns(), "batch_start_ms").groupBy("user_id", "start_time").agg(latest.alias("r"))
        tables.history.write(records.select("user_id", "start_time", "r.*"), batch_id)
        alerts = notification_record(summaries, id_parts=["batch_start_ms"])
        sent = tables.sent.before(batch_id)
        if self.cooldown_ms is None:
            alerts = alerts.withColumn("sent", F.lit(True))
            tables.sent.write(sent, batch_id)
        else:
            spaced = sent_after(alerts, sent, self.cooldown_ms).groupBy(*BATCH_KEY).agg(F.lit(True).alias("sent")).persist()
            alerts = alerts.join(spaced, list(BATCH_KEY), "left").withColumn("sent", F.coalesce("sent", F.lit(False)))
            # A later alert to users messaged longer ago is sent in any case.
            recent = spaced.groupBy("user_id").agg(F.max("batch_start_ms").alias("batch_start_ms"))
            tables.sent.write(recent.where(F.col("batch_start_ms") + self.cooldown_ms > closed_ms - WINDOW_MS), batch_id)
        alerts = alerts.persist()
        tables.notifications.write(alerts, batch_id)
        tables.outbox.write(outbox_rows(alerts.where("sent"), self.mqtt_topic, self.title), batch_id)
        alerts.unpersist()
        if self.cooldown_ms is not None:
            spaced.unpersist()


def run_alerts(
    spark: SparkSession,
    messages: DataFrame,
    tables: LiveTables,
    trigger: str | None = None,
    partition_lag_ms: int = PARTITION_LAG_MS,
    cooldown_ms: int | None = None,
    partitions: int = 1,
    idle_ms: int | None = None,
    mqtt_topic: str = DEFAULT_MQTT_TOPIC,
    title: str = ALERT_TITLE,
):
    """Starts the alert query and the quarantine of rejected records; returns both.

    Without ``trigger`` they process what is available and stop.  Records of a partition may come up to
    ``partition_lag_ms`` out of order.  No batch is closed before ``partitions`` partitions have been heard of.  With
    ``idle_ms``, a partition that has delivered nothing for so long is not waited for; what it then delivers for closed
    batches goes to the table of late readings and raises no alert.

    With ``cooldown_ms``, a user is messaged at most once in that time.  All alerts are logged; ``sent`` tells
    which ones have messages in the outbox.
    """
    spark.createDataFrame([], "kafka_ts TIMESTAMP").write.mode("ignore").parquet(tables.end_marks_path)
    marks = spark.readStream.schema("kafka_ts TIMESTAMP").parquet(tables.end_marks_path)
    rows = _arrivals(messages).unionByName(marks, allowMissingColumns=True)
    step = _Step(tables, partition_lag_ms, cooldown_ms, partitions, idle_ms, mqtt_topic, title)
    return [
        _start(rows.writeStream.foreachBatch(step), tables.checkpoint("alerts"), trigger),
        run_rejection_stream(messages, tables.quarantine_path, tables.checkpoint("quarantine"), False, trigger),
    ]


def end_input(last_arrival: DataFrame, tables: LiveTables) -> None:
    """Marks the input as complete, so that the next run closes the batches still open.

    ``last_arrival`` has one row with the last ``kafka_ts``; null if there were no records.
    """
    end = floor_to(epoch_ms(F.col("kafka_ts")), WINDOW_MS) + F.lit(WINDOW_MS)
    last_arrival.where("kafka_ts is not null").select(F.timestamp_millis(end).alias("kafka_ts")).write.mode("append").parquet(tables.end_marks_path)


def notification_log(tables: LiveTables) -> DataFrame:
    """The written alerts, one per user and alerting arrival batch, and whether the user was messaged."""
    return tables.notifications.read().select("notification_id", "user_id", "batch_start_ms", *HISTORY_COLUMNS[1:], "sent")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="posturelab.streaming.live", description=__doc__.splitlines()[0])
    parser.add_argument("servers", help="Kafka bootstrap servers")
    parser.add_argument("topic")
    parser.add_argument("out_dir")
    parser.add_argument("--trigger", default="30 seconds", help="time between micro-batches")
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    parser.add_argument("--mqtt-topic", default=DEFAULT_MQTT_TOPIC)
    parser.add_argument("--cooldown", type=float, default=0, metavar="MINUTES", help="least time between messages to a user (default: every alert is sent)")
    parser.add_argument("--partitions", type=int, default=1, help="partitions of the topic; no batch is closed before all have been heard of")
    parser.add_argument("--max-records", type=int, help="most records read in a trigger, for catching up in small steps")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="further option of the Kafka source")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("posturelab-live").getOrCreate()
    options = dict(option.split("=", 1) for option in args.option)
    messages = kafka_message_stream(spark, args.servers, args.topic, max_offsets_per_trigger=args.max_records, options=options)
    tables = live_tables(spark, args.out_dir)
    trigger = None if args.once else args.trigger
    started = run_alerts(
        spark, messages, tables, trigger, cooldown_ms=int(args.cooldown * 60_000) or None, partitions=args.partitions,
        idle_ms=None if args.once else IDLE_MS, mqtt_topic=args.mqtt_topic,
    )
    started.append(run_archive(messages, tables.archive_path, tables.checkpoint("archive"), trigger))
    if args.once:
        for query in started:
            query.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()

"""Declared schemas and readers of the message archive and the stored tables.

Every reader passes an explicit schema, so no file is sampled for inference and the
Parquet scan gets column pruning and filter pushdown from Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, "
    "key STRING, value STRING, user_id BIGINT, chair_id BIGINT"
)
#: Records as the broker delivers them: the gateway's user and chair ids are still in the headers.
TOPIC_SCHEMA = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, "
    "key STRING, value STRING, headers ARRAY<STRUCT<key: STRING, value: STRING>>"
)
HISTORY_SCHEMA = (
    "user_id BIGINT, start_time BIGINT, end_time BIGINT, grade STRING, posture_id STRING, recommendation STRING"
)
NOTIFICATION_SCHEMA = "notification_id STRING, " + HISTORY_SCHEMA
CALIBRATION_SCHEMA = (
    "sample_id BIGINT, session_id BIGINT, user_id BIGINT, chair_id BIGINT, recorded_at TIMESTAMP, "
    "pressure_one INT, pressure_two INT, pressure_three INT, pressure_four INT, "
    "distance_one INT, distance_two INT, angle INT, instructed_posture INT"
)
OUTBOX_SCHEMA = "notification_id STRING, channel STRING, topic STRING, payload STRING"

# Columns that identify one broker record.
RECORD_KEY = ("topic", "kafka_partition", "kafka_offset")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_glob(tables_dir: str, name: str) -> str:
    """Pattern of a table's path for streams, which matches both a single file and a folder of part files."""
    return f"{tables_dir.rstrip('/')}/{{{name}}}.parquet"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The raw message archive, one row per exported record (copies included)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


EVENTS_SCHEMA = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, user_id BIGINT, chair_id BIGINT, time_ms BIGINT, "
    "event_time TIMESTAMP, posture_id INT, grade STRING, recommendation STRING, arrival_ms BIGINT, event_date DATE"
)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """A landed posture-events table: decoded, classified, each record once.

    Accepted wherever an operator takes events, in place of parsing the archive.
    """
    return spark.read.schema(EVENTS_SCHEMA).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def read_notifications(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(NOTIFICATION_SCHEMA).parquet(path)


def read_calibration(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CALIBRATION_SCHEMA).parquet(path)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per broker record (topic, kafka_partition, kafka_offset).

    Rows repeating a record are exact copies, so they are equal in every column and a hash
    aggregate can drop them.
    Call this on the narrowest projection available: all rows are shuffled, keyed by the unique
    record id, so they spread evenly whatever the skew of users or devices.  They are shuffled before
    they are compared: copies are few, and a task that compared its part of the archive first would hold
    nearly all of that part in memory.
    """
    return df.repartition(*RECORD_KEY).distinct()


def _header_id(name: str) -> F.Column:
    """Id in the last header of that name; null unless it is made of digits alone and fits a long."""
    own = F.filter("headers", lambda h: h["key"] == F.lit(name))
    text = F.try_element_at(own, F.lit(-1))["value"].cast("string")
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def topic_messages(records: DataFrame) -> DataFrame:
    """Broker records in the layout of the message archive, with user and chair taken from their headers."""
    return records.select(
        *RECORD_KEY, "kafka_ts", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        _header_id("user-id").alias("user_id"), _header_id("chair-id").alias("chair_id"),
    )


def message_value(messages: DataFrame) -> DataFrame:
    """Each record's body text exactly as stored, without the device key."""
    return distinct_records(messages.select(*RECORD_KEY, "value"))


def records(messages: DataFrame) -> DataFrame:
    """Each broker record once, every column copied unchanged."""
    return distinct_records(messages)


def user_or_default(col: str = "user_id") -> F.Column:
    """A missing user or chair id means the single default user/chair 1."""
    return F.coalesce(F.col(col), F.lit(1).cast("bigint"))

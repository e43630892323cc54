"""Message-to-event operators: decode, quarantine, name, classify and label readings.

All of them start from the raw archive (or a stream with the same columns) and keep
the record id (topic, kafka_partition, kafka_offset).  The JSON body is parsed once
per row, on the map side; record copies are removed afterwards on narrow rows, so
the de-duplication shuffle never carries message text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posturelab.config import CHANNEL_ROLES, CHANNELS
from posturelab.functions import decode as D
from posturelab.functions.rules import classify, grade_of, recommendation_of
from posturelab.functions.timeutil import epoch_ms, instant_of
from posturelab.sources.archive import RECORD_KEY, distinct_records, user_or_default

KEY = list(RECORD_KEY)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every archive row with its decode: ``reason``, ``defaulted`` and the eight fields.

    Row-level and shuffle-free; copies of a record are still present.  ``time`` is
    renamed ``time_ms``.
    """
    base = messages.select(*KEY, "kafka_ts", "key", "value", "user_id", "chair_id")
    return D.with_decode(base, "value").withColumnRenamed("time", "time_ms")


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull())


def _fail_on_rejection(decoded: DataFrame) -> DataFrame:
    """Keeps every row, but raises at the first rejected one (the condition is never pruned)."""
    message = F.concat(
        F.lit("rejected message "),
        F.concat_ws(":", *[F.col(c).cast("string") for c in KEY]),
        F.lit(": "),
        F.col("reason"),
    )
    return decoded.where(F.when(F.col("reason").isNotNull(), F.raise_error(message)).isNull())


def decode_readings(messages: DataFrame, strict: bool = False) -> DataFrame:
    """One row per accepted record: record id, user and chair (null read as 1), seven channels, time_ms.

    With ``strict`` the job fails at the first rejected record instead of skipping it.
    """
    decoded = decode_messages(messages)
    if strict:
        decoded = _fail_on_rejection(decoded)
    rows = accepted(decoded).select(
        *KEY,
        user_or_default("user_id").alias("user_id"),
        user_or_default("chair_id").alias("chair_id"),
        *CHANNELS,
        "time_ms",
    )
    return distinct_records(rows)


def reject_invalid_readings(messages: DataFrame) -> DataFrame:
    """One row per rejected record: record id, user_id as stored, body as stored and the reason."""
    rows = rejected(decode_messages(messages)).select(*KEY, "user_id", "value", "reason")
    return distinct_records(rows)


def default_missing_fields(messages: DataFrame) -> DataFrame:
    """Accepted records with at least one absent, null or empty field, and which ones."""
    rows = (
        accepted(decode_messages(messages))
        .where(F.size("defaulted") > 0)
        .select(*KEY, "defaulted", "time_ms")
    )
    return distinct_records(rows)


def name_channels(messages: DataFrame) -> DataFrame:
    """Decoded readings with the numbered channels renamed to their seat roles."""
    readings = decode_readings(messages)
    return readings.select(
        *KEY, "user_id", "time_ms", *[F.col(c).alias(CHANNEL_ROLES[c]) for c in CHANNELS]
    )


def _classified(messages: DataFrame) -> DataFrame:
    """Accepted, de-duplicated records reduced to the columns every summary needs."""
    rows = accepted(decode_messages(messages)).select(
        *KEY,
        user_or_default("user_id").alias("user_id"),
        user_or_default("chair_id").alias("chair_id"),
        "time_ms",
        classify({c: F.col(c) for c in CHANNELS}).alias("posture_id"),
        epoch_ms(F.col("kafka_ts")).alias("arrival_ms"),
    )
    return distinct_records(rows)


def classify_posture(messages: DataFrame) -> DataFrame:
    """Posture id of the first threshold rule each accepted reading matches."""
    return _classified(messages).select(*KEY, "user_id", "time_ms", "posture_id")


def label_posture(messages: DataFrame) -> DataFrame:
    """Grade and recommendation of each accepted reading's posture id."""
    return _classified(messages).select(
        *KEY,
        "posture_id",
        grade_of(F.col("posture_id")).alias("grade"),
        recommendation_of(F.col("posture_id")).alias("recommendation"),
    )


def posture_events(messages: DataFrame) -> DataFrame:
    """Full posture events: record id, user, chair, reading time, instant, posture and labels.

    Labels and the instant are derived after de-duplication, so the shuffle moves
    only ids, times and the posture id.
    """
    return _classified(messages).select(
        *KEY,
        "user_id",
        "chair_id",
        "time_ms",
        instant_of(F.col("time_ms")).alias("event_time"),
        "posture_id",
        grade_of(F.col("posture_id")).alias("grade"),
        recommendation_of(F.col("posture_id")).alias("recommendation"),
    )


def event_core(messages: DataFrame) -> DataFrame:
    """Narrow events (record id, user_id, chair_id, time_ms, posture_id, arrival_ms) for aggregations.

    Columns a caller does not use are pruned by Catalyst down to the scan.
    """
    return _classified(messages)

"""Alert shaping: history records, notification records and outbox messages."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posturelab.config import ALERT_TITLE, DEFAULT_MQTT_TOPIC, PUSH_TOPIC
from posturelab.functions.records import history_columns, mqtt_payload, notification_id, push_payload
from posturelab.operators.summary import alert_filter


def history_record(summaries: DataFrame) -> DataFrame:
    """Each summary, whatever its grade, as a stored posture-history record."""
    return summaries.select(*history_columns())


def notification_record(summaries: DataFrame, id_parts: Sequence[str] = (), alert_grades=None) -> DataFrame:
    """Each alerting summary as a notification-log record with a content-derived id.

    The id hashes ``user_id:start_time:end_time:posture_id`` plus ``id_parts``
    (arrival batches add their batch start, because two batches may share a span),
    so a retried batch reproduces the same ids.
    """
    parts = [F.col("user_id"), F.col("start_time"), F.col("end_time"), F.col("posture_id")]
    parts += [F.col(c) for c in id_parts]
    alerts = alert_filter(summaries, alert_grades)
    extra = [c for c in id_parts]
    return alerts.select(notification_id(parts).alias("notification_id"), *extra, *history_columns())


def push_messages(notifications: DataFrame, title: str = ALERT_TITLE) -> DataFrame:
    """Push payload of each notification."""
    return notifications.select("notification_id", push_payload(F.col("recommendation"), PUSH_TOPIC, title).alias("payload"))


def mqtt_messages(notifications: DataFrame, title: str = ALERT_TITLE) -> DataFrame:
    """Device-broker payload of each notification, carrying the recommendation as its body."""
    return notifications.select("notification_id", mqtt_payload(F.col("recommendation"), title).alias("payload"))


def push_outbox_rows(notifications: DataFrame, title: str = ALERT_TITLE) -> DataFrame:
    """Outbox rows (notification_id, channel 'push', topic, payload)."""
    return notifications.select(
        "notification_id",
        F.lit("push").alias("channel"),
        F.lit(PUSH_TOPIC).alias("topic"),
        push_payload(F.col("recommendation"), PUSH_TOPIC, title).alias("payload"),
    )


def mqtt_outbox_rows(notifications: DataFrame, mqtt_topic: str = DEFAULT_MQTT_TOPIC, title: str = ALERT_TITLE) -> DataFrame:
    """Outbox rows (notification_id, channel 'mqtt', broker topic, payload)."""
    return notifications.select(
        "notification_id",
        F.lit("mqtt").alias("channel"),
        F.lit(mqtt_topic).alias("topic"),
        mqtt_payload(F.col("recommendation"), title).alias("payload"),
    )


def outbox_rows(notifications: DataFrame, mqtt_topic: str = DEFAULT_MQTT_TOPIC, title: str = ALERT_TITLE) -> DataFrame:
    """Both outbox rows of every notification."""
    return push_outbox_rows(notifications, title).unionByName(mqtt_outbox_rows(notifications, mqtt_topic, title))


def _spaced(alerts: DataFrame, cooldown_ms: int) -> DataFrame:
    """Of each user's ``alerts``, the first and then each that starts ``cooldown_ms`` or more after the last one taken.

    Adds ``number``, the alert's place among all of the user's.  An alert that follows the one before it by the
    cool-down or more is always taken, so a user's alerts are cut there into spells, which can be worked through apart.
    """
    by_time = Window.partitionBy("user_id").orderBy("batch_start_ms")
    rested = F.col("batch_start_ms") - F.lag("batch_start_ms").over(by_time) >= cooldown_ms
    spells = alerts.select("*", F.row_number().over(by_time).cast("bigint").alias("number"), rested.alias("rested"))
    spells = spells.withColumn("spell", F.count_if("rested").over(by_time))

    def taken(spell: pd.DataFrame) -> pd.DataFrame:
        spell = spell.sort_values("batch_start_ms")
        starts, chosen, at = spell["batch_start_ms"].to_numpy(), [], 0
        while at < len(starts):
            chosen.append(at)
            at = int(np.searchsorted(starts, starts[at] + cooldown_ms))
        return spell.iloc[chosen].drop(columns=["rested", "spell"])

    return spells.groupBy("user_id", "spell").applyInPandas(taken, spells.drop("rested", "spell").schema)


def cool_down(summaries: DataFrame, cooldown_ms: int = 1_800_000) -> DataFrame:
    """The alerts that are sent if a user gets at most one per ``cooldown_ms``, with the number held back before each.

    ``summaries`` are those of arrival batches.  A user's first alert is sent, and each later one that starts at least
    ``cooldown_ms`` after the last one sent.
    """
    columns = ["user_id", "batch_start_ms", "grade", "posture_id", "recommendation"]
    kept = _spaced(alert_filter(summaries).select(*columns), cooldown_ms)
    before = F.lag("number", 1, 0).over(Window.partitionBy("user_id").orderBy("batch_start_ms"))
    return kept.select(*columns, (F.col("number") - before - 1).alias("held_back"))


def sent_after(alerts: DataFrame, last_sent: DataFrame, cooldown_ms: int) -> DataFrame:
    """``user_id`` and ``batch_start_ms`` of the alerts that :func:`cool_down` sends, going on from earlier ones.

    ``last_sent`` has the last alert sent to each user so far; it is returned too.  All of ``alerts`` start later.
    """
    key = ["user_id", "batch_start_ms"]
    return _spaced(last_sent.select(*key).union(alerts.select(*key)), cooldown_ms).select(*key)

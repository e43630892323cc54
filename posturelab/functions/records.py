"""Record builders: stored history rows, notification ids and alert message payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from posturelab.config import ALERT_TITLE, PUSH_TOPIC

HISTORY_COLUMNS = ("user_id", "start_time", "end_time", "grade", "posture_id", "recommendation")


def history_columns(posture_id: str = "posture_id") -> list[Column]:
    """The six stored history attributes; the posture id is stored as decimal text."""
    return [
        F.col("user_id"),
        F.col("start_time"),
        F.col("end_time"),
        F.col("grade"),
        F.col(posture_id).cast("string").alias("posture_id"),
        F.col("recommendation"),
    ]


def notification_id(parts: Sequence[Column]) -> Column:
    """Repeatable alert id: lowercase hex SHA-256 of the parts in decimal, joined by colons."""
    return F.sha2(F.concat_ws(":", *[p.cast("string") for p in parts]), 256)


def push_payload(recommendation: Column, topic: str = PUSH_TOPIC, title: str = ALERT_TITLE) -> Column:
    """Compact push message JSON: {"message":{"topic":..,"notification":{"body":..,"title":..}}}."""
    return F.to_json(
        F.struct(
            F.struct(
                F.lit(topic).alias("topic"),
                F.struct(recommendation.alias("body"), F.lit(title).alias("title")).alias("notification"),
            ).alias("message")
        ),
        {"ignoreNullFields": "false"},
    )


def mqtt_payload(recommendation: Column, title: str = ALERT_TITLE) -> Column:
    """Compact device-broker message JSON: {"body":..,"title":..}."""
    return F.to_json(F.struct(recommendation.alias("body"), F.lit(title).alias("title")), {"ignoreNullFields": "false"})

"""Operators over the stored posture history and notification log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posturelab.functions.records import HISTORY_COLUMNS
from posturelab.functions.rules import is_alert

WINDOW_KEY = ("user_id", "start_time", "end_time", "posture_id")


def latest_user_posture(history: DataFrame) -> DataFrame:
    """Each user's stored record with the largest start_time, as stored (nulls kept)."""
    latest = F.max_by(F.struct(*HISTORY_COLUMNS), F.col("start_time"))
    return history.groupBy("user_id").agg(latest.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in HISTORY_COLUMNS])


def history_alert_consistency(history: DataFrame, notifications: DataFrame, alert_grades=None) -> DataFrame:
    """Windows whose history and alert log disagree.

    ``missing_alert``: a bad history window without a log row; ``orphan_alert``: log
    rows without a history window; ``repeated_alert``: a history window with two or
    more log rows.  Both tables are reduced to one tagged row per record and grouped
    once by the window (nulls grouping together), so no join is needed.
    """
    h = history.select(
        *WINDOW_KEY,
        F.lit(1).alias("in_history"),
        F.when(is_alert(F.col("grade"), alert_grades), F.lit(1)).otherwise(F.lit(0)).alias("bad"),
        F.lit(0).alias("log_rows"),
    )
    n = notifications.select(*WINDOW_KEY, F.lit(0).alias("in_history"), F.lit(0).alias("bad"), F.lit(1).alias("log_rows"))
    per_window = h.unionByName(n).groupBy(*WINDOW_KEY).agg(
        F.max("in_history").alias("in_history"), F.max("bad").alias("bad"), F.sum("log_rows").cast("bigint").alias("alerts")
    )
    issue = (
        F.when((F.col("in_history") == 1) & (F.col("bad") == 1) & (F.col("alerts") == 0), F.lit("missing_alert"))
        .when((F.col("in_history") == 0) & (F.col("alerts") > 0), F.lit("orphan_alert"))
        .when((F.col("in_history") == 1) & (F.col("alerts") >= 2), F.lit("repeated_alert"))
    )
    return per_window.select(*WINDOW_KEY, issue.alias("issue"), "alerts").where(F.col("issue").isNotNull())


def notification_dedup(notifications: DataFrame) -> DataFrame:
    """One row per alert logged under several ids: the smallest id and the number of copies."""
    return notifications.groupBy(*HISTORY_COLUMNS).agg(
        F.min("notification_id").alias("notification_id"), F.count(F.lit(1)).alias("copies")
    ).select("notification_id", *HISTORY_COLUMNS, "copies")

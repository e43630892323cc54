"""User-facing habit reports built on the window summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posturelab.config import POSTURE_IDS, WINDOW_MS
from posturelab.functions.rules import grade_of, is_alert
from posturelab.functions.timeutil import MS_PER_DAY, floor_div, utc_date, utc_hour
from posturelab.operators.summary import dominant_of, window_stats

GOOD_GRADES = ("Good", "Very Good")
NOT_SITTING_ID = 8


def week_start(ms) -> F.Column:
    """Monday (UTC) of the ISO week holding an epoch-millisecond instant."""
    day = floor_div(ms, MS_PER_DAY)
    # 1970-01-01 was a Thursday: (day + 3) mod 7 counts days since Monday.
    return F.date_from_unix_date((day - F.pmod(day + F.lit(3), F.lit(7))).try_cast("int"))


def user_weekly_scorecard(events: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Per user and ISO week: readings, sitting readings, readings in good postures and their
    share of sitting, summarised windows and alerting windows.

    Rolled up from the per-window counters, so the readings are aggregated once and
    the weekly rollup works on one row per window.
    """
    stats = window_stats(events, window_ms)
    ids = sorted(POSTURE_IDS)
    counts = F.col("counts")
    good = counts[ids.index(1)] + counts[ids.index(2)]
    windows = stats.select(
        "user_id",
        "window_start_ms",
        "events",
        counts[ids.index(NOT_SITTING_ID)].alias("not_sitting"),
        good.alias("good"),
        is_alert(grade_of(dominant_of(counts))).alias("alert"),
    )
    weekly = windows.groupBy("user_id", week_start(F.col("window_start_ms")).alias("week_start")).agg(
        F.sum("events").alias("readings"),
        (F.sum("events") - F.sum("not_sitting")).alias("sitting_readings"),
        F.sum("good").alias("good_readings"),
        F.count(F.lit(1)).alias("windows"),
        F.count_if("alert").alias("alert_windows"),
    )
    return weekly.select(
        "user_id",
        "week_start",
        "readings",
        "sitting_readings",
        "good_readings",
        F.when(F.col("sitting_readings") > 0, F.col("good_readings") / F.col("sitting_readings")).alias("good_share"),
        "windows",
        "alert_windows",
    )


def alert_follow_up(summaries: DataFrame) -> DataFrame:
    """For every alerting window: the start of the user's next window graded good, and the wait.

    ``recovered_ms`` is null when no later good window exists.  The ordering runs over
    one user's windows, latest first, so that the minimum of the later ones is a running one.
    """
    good_start = F.when(F.col("grade").isin(*GOOD_GRADES), F.col("window_start_ms"))
    later = Window.partitionBy("user_id").orderBy(F.desc("window_start_ms")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        summaries.select("user_id", "window_start_ms", "posture_id", "grade",
                         F.min(good_start).over(later).alias("recovered_ms"))
        .where(is_alert(F.col("grade")))
        .select(
            "user_id",
            "window_start_ms",
            "posture_id",
            "grade",
            "recovered_ms",
            F.try_subtract(F.col("recovered_ms"), F.col("window_start_ms")).alias("wait_ms"),
        )
    )


def daily_window_outcomes(summaries: DataFrame) -> DataFrame:
    """Per user and UTC day of the window: windows, and how many ended good, alerting or empty-seat."""
    return summaries.groupBy("user_id", utc_date(F.col("window_start_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("grade").isin(*GOOD_GRADES)).alias("good"),
        F.count_if(is_alert(F.col("grade"))).alias("alerts"),
        F.count_if(F.col("grade") == F.lit("Not Sitting")).alias("not_sitting"),
    )


def alert_rate_by_hour(summaries: DataFrame) -> DataFrame:
    """Per UTC hour of day, over all users: windows, alerting windows and their share."""
    return (
        summaries.groupBy(utc_hour(F.col("window_start_ms")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("windows"), F.count_if(is_alert(F.col("grade"))).alias("alerts"))
        .withColumn("alert_share", F.col("alerts") / F.col("windows"))
    )

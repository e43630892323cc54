"""Operators over the time order of a user's readings or windows.

Window-level operators (streaks, transitions) work on one row per user and window,
whose number per user is bounded by the time the data spans, not by its volume.

Reading-level operators (sessions, durations) must not sort all of one user's
readings in one task: a single device identity may carry a large share of the
archive.  They first collapse readings that share a user and a millisecond
(a partially aggregated, evenly spread shuffle), then order points only inside
``(user, chunk)`` groups of bounded time length, and finally stitch the chunks
of each user together from per-chunk summaries, whose number per user is again
bounded by the time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posturelab.config import POSTURE_IDS, WINDOW_MS
from posturelab.functions.rules import is_alert
from posturelab.functions.timeutil import floor_div
from posturelab.operators.events import KEY
from posturelab.operators.summary import dominant_of
from posturelab.workspace import stage

# Time length of the groups inside which readings are ordered.
CHUNK_MS = 3_600_000


def posture_transitions(summaries: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Counts of (previous dominant posture -> next) between a user's adjacent windows.

    Each summary is emitted twice, as the "to" side of its own window and as the
    "from" side of the next window; one aggregate keyed by (user, window) pairs the
    two sides.  The summaries are computed once, there is no join, and the shuffle is
    keyed by (user, window), so no user is gathered in one task.
    """
    sides = F.array(
        F.struct(F.col("window_start_ms").alias("w"), F.lit(None).cast("int").alias("from_p"),
                 F.col("posture_id").alias("to_p")),
        F.struct(F.try_add(F.col("window_start_ms"), F.lit(window_ms).cast("bigint")).alias("w"),
                 F.col("posture_id").alias("from_p"), F.lit(None).cast("int").alias("to_p")),
    )
    pairs = (
        summaries.select("user_id", F.inline(sides))
        .groupBy("user_id", "w")
        .agg(F.max("from_p").alias("from_posture"), F.max("to_p").alias("to_posture"))
        .where(F.col("from_posture").isNotNull() & F.col("to_posture").isNotNull())
    )
    return pairs.groupBy("user_id", "from_posture", "to_posture").agg(F.count(F.lit(1)).alias("n"))


def bad_window_streaks(summaries: DataFrame, window_ms: int = WINDOW_MS, alert_grades=None) -> DataFrame:
    """Each user's longest run of consecutive alerting windows (earliest run on a tie)."""
    alerts = summaries.where(is_alert(F.col("grade"), alert_grades)).select("user_id", "window_start_ms")
    order = Window.partitionBy("user_id").orderBy("window_start_ms")
    # Within a run, window index minus row number is constant.
    island = floor_div(F.col("window_start_ms"), window_ms) - F.row_number().over(order)
    runs = (
        alerts.select("user_id", "window_start_ms", island.alias("island"))
        .groupBy("user_id", "island")
        .agg(F.count(F.lit(1)).alias("length"), F.min("window_start_ms").alias("run_start"))
    )
    best = F.max_by(F.struct("length", "run_start"), F.struct(F.col("length"), -F.col("run_start")))
    return runs.groupBy("user_id").agg(
        best.alias("best"), F.sum("length").alias("alert_windows")
    ).select(
        "user_id",
        F.col("best.length").alias("longest"),
        F.col("best.run_start").alias("longest_start_ms"),
        "alert_windows",
    )


def _count_columns(prefix: str = "c"):
    return [f"{prefix}{i}" for i in sorted(POSTURE_IDS)]


def _points(events: DataFrame) -> DataFrame:
    """One row per (user, time_ms): readings per posture id and the last record by id order."""
    return events.groupBy("user_id", "time_ms").agg(
        *[F.count_if(F.col("posture_id") == F.lit(i)).alias(c) for i, c in zip(sorted(POSTURE_IDS), _count_columns())],
        F.count(F.lit(1)).alias("readings"),
        F.max_by(F.struct(*KEY, "posture_id"), F.struct(*KEY)).alias("last"),
    )


def _next_point_time(points: DataFrame, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Adds ``next_time``: the user's next later reading time, or null for the last point.

    Points are ordered only inside (user, chunk); a chunk's last point takes the first
    time of the user's next non-empty chunk, found over per-chunk summaries.  The
    points feed both paths, so they are checkpointed once (they are already
    aggregated, much smaller than the readings).
    """
    chunked = stage(points.withColumn("chunk", floor_div(F.col("time_ms"), chunk_ms)), "points")
    in_chunk = Window.partitionBy("user_id", "chunk").orderBy("time_ms")
    with_lead = chunked.withColumn("next_in_chunk", F.lead("time_ms").over(in_chunk))
    firsts = chunked.groupBy("user_id", "chunk").agg(F.min("time_ms").alias("chunk_first"))
    by_chunk = Window.partitionBy("user_id").orderBy("chunk")
    next_chunk = firsts.select("user_id", "chunk", F.lead("chunk_first").over(by_chunk).alias("next_chunk_first"))
    return (
        with_lead.join(next_chunk, ["user_id", "chunk"])
        .withColumn("next_time", F.coalesce("next_in_chunk", "next_chunk_first"))
        .drop("next_in_chunk", "next_chunk_first")
    )


def reading_durations(events: DataFrame, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Each event with the time until the same user's next event (null for the last one).

    Events are ordered by time_ms, then record id.  Among events sharing a time, all
    but the last have duration 0; the last one waits for the next later time.  The
    narrow events are read twice (per-millisecond points, then the event rows), so
    they are checkpointed to the session's checkpoint folder once instead of
    decoding the archive twice.
    """
    events = stage(events.select(*KEY, "user_id", "time_ms", "posture_id"), "events")
    points = _next_point_time(_points(events), chunk_ms).select(
        "user_id", "time_ms", "next_time", F.struct(*[F.col(f"last.{k}") for k in KEY]).alias("last_key")
    )
    joined = events.join(points, ["user_id", "time_ms"])
    is_last = F.struct(*KEY) == F.col("last_key")
    duration = F.when(is_last, F.try_subtract(F.col("next_time"), F.col("time_ms"))).otherwise(F.lit(0).cast("bigint"))
    return joined.select(*KEY, "user_id", "time_ms", "posture_id", duration.alias("duration_ms"))


def time_in_posture(events: DataFrame, gap_ms: int = 300_000, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Per user and posture: readings, and time held summed over steps of at most ``gap_ms``.

    Computed from per-millisecond points alone: a point carries its readings per
    posture, and the only non-zero step at a point belongs to its last event.
    """
    points = _next_point_time(_points(events), chunk_ms)
    step = F.try_subtract(F.col("next_time"), F.col("time_ms"))
    held = F.when(step <= F.lit(gap_ms), step).otherwise(F.lit(0).cast("bigint"))
    per_posture = F.array(
        *[
            F.struct(
                F.lit(i).alias("posture_id"),
                F.col(c).alias("readings"),
                F.when(F.col("last.posture_id") == F.lit(i), held).otherwise(F.lit(0).cast("bigint")).alias("held"),
            )
            for i, c in zip(sorted(POSTURE_IDS), _count_columns())
        ]
    )
    return (
        points.select("user_id", F.inline(per_posture))
        .groupBy("user_id", "posture_id")
        .agg(F.sum("readings").alias("readings"), F.sum("held").alias("held_ms"))
        .where(F.col("readings") > 0)
        .select("user_id", F.col("posture_id").cast("int"), "readings", "held_ms")
    )


def sitting_sessions(events: DataFrame, gap_ms: int = 300_000, chunk_ms: int = CHUNK_MS,
                     not_sitting_id: int = 8) -> DataFrame:
    """Sessions of sitting readings split where the next reading is more than ``gap_ms`` later.

    Not-sitting readings are left out entirely.  Sessions are first cut inside each
    (user, chunk), then fragments of one user are merged where the gap between them
    is at most ``gap_ms``.
    """
    counts = _count_columns()
    points = _points(events.where(F.col("posture_id") != F.lit(not_sitting_id))).withColumn(
        "chunk", floor_div(F.col("time_ms"), chunk_ms)
    )
    in_chunk = Window.partitionBy("user_id", "chunk").orderBy("time_ms")
    breaks = F.when(
        F.try_subtract(F.col("time_ms"), F.lag("time_ms").over(in_chunk)) <= F.lit(gap_ms), F.lit(0)
    ).otherwise(F.lit(1))
    fragments = (
        points.withColumn("starts", breaks)
        .withColumn("fragment", F.sum("starts").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "chunk", "fragment")
        .agg(
            F.min("time_ms").alias("first_ms"),
            F.max("time_ms").alias("last_ms"),
            F.sum("readings").alias("readings"),
            *[F.sum(c).alias(c) for c in counts],
        )
    )
    by_user = Window.partitionBy("user_id").orderBy("first_ms")
    joins_previous = F.try_subtract(F.col("first_ms"), F.lag("last_ms").over(by_user)) <= F.lit(gap_ms)
    sessions = (
        fragments.withColumn("starts", F.when(joins_previous, F.lit(0)).otherwise(F.lit(1)))
        .withColumn("session", F.sum("starts").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_ms").alias("session_start_ms"),
            F.max("last_ms").alias("session_end_ms"),
            F.sum("readings").alias("readings"),
            *[F.sum(c).alias(c) for c in counts],
        )
    )
    return sessions.select(
        "user_id",
        "session_start_ms",
        "session_end_ms",
        "readings",
        dominant_of(F.array(*[F.col(c) for c in counts])).alias("posture_id"),
    )

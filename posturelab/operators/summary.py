"""Per-user window aggregates: posture counts, time span, dominant posture and summaries.

Every summary comes from one grouped aggregate, :func:`window_stats`, keyed by
``(user_id, window_start_ms)``.  It keeps one reading counter per posture id, plus
the first and last reading time, in fixed-width aggregation buffers.  Spark plans
it as a partial aggregate, one exchange and a final aggregate, so a hot user or
window is combined map-side before the shuffle.  The dominant posture is the
first maximum of the counter array, which makes the lowest id win a tie, with no
sort and no second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posturelab.config import CHANNELS, POSTURE_IDS, RULES, WINDOW_MS
from posturelab.functions.rules import classify, grade_of, is_alert, recommendation_of
from posturelab.functions.timeutil import floor_to
from posturelab.operators.events import accepted, decode_messages
from posturelab.sources.archive import RECORD_KEY, distinct_records, user_or_default


def posture_histogram(posture_id: Column, ids: Sequence[int] = POSTURE_IDS) -> Column:
    """Aggregate: array of reading counts, one per posture id in ascending id order."""
    return F.array(*[F.count_if(posture_id == F.lit(i)) for i in sorted(ids)])


def dominant_of(counts: Column, ids: Sequence[int] = POSTURE_IDS) -> Column:
    """Posture id with the largest count; the lowest id wins a tie."""
    ordered = F.array(*[F.lit(i) for i in sorted(ids)])
    return F.element_at(ordered, F.array_position(counts, F.array_max(counts)).cast("int"))


def window_stats(
    events: DataFrame,
    window_ms: int = WINDOW_MS,
    group: Sequence[str] = ("user_id",),
    time_col: str = "time_ms",
    window_col: str = "window_start_ms",
    window_start: Column | None = None,
) -> DataFrame:
    """One row per group and window with ``counts`` (per posture id), ``start_time``, ``end_time``, ``events``.

    ``window_start`` overrides how rows are cut into windows; by default it is
    ``time_col`` rounded down to a multiple of ``window_ms``.
    """
    start = window_start if window_start is not None else floor_to(F.col(time_col), window_ms)
    return (
        events.select(*group, start.alias(window_col), time_col, "posture_id")
        .groupBy(*group, window_col)
        .agg(
            posture_histogram(F.col("posture_id")).alias("counts"),
            F.min(time_col).alias("start_time"),
            F.max(time_col).alias("end_time"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def merge_stats(parts: DataFrame, window_col: str = "window_start_ms") -> DataFrame:
    """:func:`window_stats` rows of whole windows from those of their parts."""
    counts = F.array(*[F.sum(F.col("counts")[i]) for i in range(len(POSTURE_IDS))])
    return parts.groupBy("user_id", window_col).agg(
        counts.alias("counts"), F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("events").alias("events")
    )


def summarize(stats: DataFrame, group: Sequence[str] = ("user_id",), window_col: str = "window_start_ms") -> DataFrame:
    """Window summaries (dominant posture, time span, labels) from :func:`window_stats` rows."""
    pid = dominant_of(F.col("counts"))
    return stats.select(
        *group,
        window_col,
        "start_time",
        "end_time",
        pid.alias("posture_id"),
        grade_of(pid).alias("grade"),
        recommendation_of(pid).alias("recommendation"),
    )


def posture_counts(events: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Readings per user, window and posture; postures without readings have no row."""
    return counts_from_stats(window_stats(events, window_ms))


def earliest_reading(events: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    start = floor_to(F.col("time_ms"), window_ms).alias("window_start_ms")
    return events.groupBy("user_id", start).agg(F.min("time_ms").alias("start_time"))


def latest_reading(events: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    start = floor_to(F.col("time_ms"), window_ms).alias("window_start_ms")
    return events.groupBy("user_id", start).agg(F.max("time_ms").alias("end_time"))


def dominant_posture(events: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Most frequent posture of each user and window with its count (lowest id on a tie)."""
    stats = window_stats(events, window_ms)
    return stats.select(
        "user_id",
        "window_start_ms",
        dominant_of(F.col("counts")).alias("posture_id"),
        F.array_max("counts").alias("n"),
    )


def window_summary(events: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """For each user and window: dominant posture, reading time span and advice."""
    return summarize(window_stats(events, window_ms))


def alert_filter(summaries: DataFrame, alert_grades: Sequence[str] | None = None) -> DataFrame:
    """Summaries whose winning grade raises an alert; applied after the vote."""
    return summaries.where(is_alert(F.col("grade"), alert_grades))


def counts_preview(events: DataFrame, k: int = 10, window_ms: int = WINDOW_MS) -> DataFrame:
    """The top ``k`` posture counts of each user and window, largest first, then lowest id.

    Ranks are taken inside each window's counter array (sorted, then exploded with
    positions), so the top-k costs no window sort and no extra shuffle.
    """
    return preview_from_stats(window_stats(events, window_ms), k)


def preview_from_stats(stats: DataFrame, k: int = 10, window_col: str = "window_start_ms") -> DataFrame:
    """Top-``k`` rows (rank, posture_id, n) of each counter array of :func:`window_stats` rows."""
    ids = sorted(POSTURE_IDS)
    # Entries (-n, id) for postures with readings; ascending order is n descending, then id.
    entries = F.array(
        *[
            F.when(F.col("counts")[j] > 0, F.struct((-F.col("counts")[j]).alias("neg_n"), F.lit(i).alias("posture_id")))
            for j, i in enumerate(ids)
        ]
    )
    ranked = F.sort_array(F.array_compact(entries))
    return (
        stats.select("user_id", window_col, F.posexplode(F.slice(ranked, 1, k)).alias("pos", "entry"))
        .select(
            "user_id",
            window_col,
            (F.col("pos") + 1).cast("int").alias("rank"),
            F.col("entry.posture_id").cast("int").alias("posture_id"),
            (-F.col("entry.neg_n")).alias("n"),
        )
    )


def hourly_posture_summary(events: DataFrame, window_ms: int = 3_600_000) -> DataFrame:
    """The window summary with a longer window (default one hour), with reading counts."""
    stats = window_stats(events, window_ms)
    pid = dominant_of(F.col("counts"))
    return stats.select(
        "user_id",
        "window_start_ms",
        "start_time",
        "end_time",
        F.col("events").alias("readings"),
        pid.alias("posture_id"),
        grade_of(pid).alias("grade"),
    )


def arrival_batch_stats(events: DataFrame, batch_ms: int = WINDOW_MS) -> DataFrame:
    """:func:`window_stats` cut by arrival: ``batch_start_ms`` is the arrival time rounded down."""
    return window_stats(
        events.select("user_id", "time_ms", "posture_id", "arrival_ms"),
        batch_ms,
        window_col="batch_start_ms",
        window_start=floor_to(F.col("arrival_ms"), batch_ms),
    )


def arrival_batch_summary(events: DataFrame, batch_ms: int = WINDOW_MS) -> DataFrame:
    """Summaries of each user's arrival batches, late and faulty reading times included."""
    return summarize(arrival_batch_stats(events, batch_ms), window_col="batch_start_ms")


def counts_from_stats(stats: DataFrame, window_col: str = "window_start_ms") -> DataFrame:
    """Per-posture rows (``posture_id``, ``n`` > 0) from the counter arrays of :func:`window_stats`."""
    ids = F.array(*[F.lit(i) for i in sorted(POSTURE_IDS)])
    pairs = F.arrays_zip(ids.alias("posture_id"), F.col("counts").alias("n"))
    return (
        stats.select("user_id", window_col, F.inline(pairs))
        .where(F.col("n") > 0)
        .select("user_id", window_col, F.col("posture_id").cast("int"), "n")
    )


def rule_order_impact(messages: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Windows whose dominant posture changes if the mid-seat rule is tested before the on-edge rule.

    In the present order the on-edge rule (posture 4) catches every reading that the mid-seat rule (6) describes.
    Both orders are counted in one pass over the readings.
    """
    mid_seat = next(r for r in RULES if r.posture_id == 6)
    reordered = []
    for rule in RULES:
        if rule is not mid_seat:
            reordered += [mid_seat, rule] if rule.posture_id == 4 else [rule]
    channels = {c: F.col(c) for c in CHANNELS}
    readings = distinct_records(
        accepted(decode_messages(messages)).select(
            *RECORD_KEY, user_or_default().alias("user_id"), "time_ms",
            classify(channels).alias("posture_id"), classify(channels, reordered).alias("new_id"),
        )
    )
    counts = readings.groupBy("user_id", floor_to(F.col("time_ms"), window_ms).alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("new_id") == 4).alias("on_edge"),
        F.count_if(F.col("new_id") == 6).alias("mid_seat"),
        dominant_of(posture_histogram(F.col("posture_id"))).alias("posture_id"),
        dominant_of(posture_histogram(F.col("new_id"))).alias("new_posture_id"),
    )
    return counts.where("posture_id <> new_posture_id").select(
        "user_id", "window_start_ms", "readings", "on_edge", "mid_seat", "new_posture_id",
        is_alert(grade_of(F.col("new_posture_id"))).alias("new_alert"),
    )

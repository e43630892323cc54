"""Data-quality reports over the message archive: rejections, lateness, clocks, copies, devices.

Each report removes record copies on narrow rows first (a shuffle keyed by the
unique record id, so it spreads evenly), then aggregates with map-side partial
aggregation, so a hot device or user is combined before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posturelab.config import CHANNELS, WINDOW_MS
from posturelab.functions.decode import REASONS
from posturelab.functions.timeutil import MS_PER_DAY, MS_PER_HOUR, epoch_ms, floor_to, utc_date
from posturelab.operators.events import KEY, decode_messages, decode_readings
from posturelab.sources.archive import distinct_records


def rejection_report(messages: DataFrame) -> DataFrame:
    """Rejected records per arrival day (UTC) and reason, with their share of the day's records."""
    rows = distinct_records(decode_messages(messages).select(*KEY, "kafka_ts", "reason"))
    per_day = rows.groupBy(utc_date(epoch_ms(F.col("kafka_ts"))).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REASONS],
    )
    pairs = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rejected")) for r in REASONS])
    return (
        per_day.select("day", "records", F.inline(pairs))
        .where(F.col("rejected") > 0)
        .select("day", "reason", "rejected", (F.col("rejected") / F.col("records")).alias("share"))
    )


def _late_flag(events: DataFrame, window_ms: int, delay_ms: int):
    window_start = floor_to(F.col("time_ms"), window_ms)
    return F.col("arrival_ms") >= F.try_add(window_start, F.lit(window_ms + delay_ms).cast("bigint"))


def late_readings(events: DataFrame, window_ms: int = WINDOW_MS, delay_ms: int = WINDOW_MS) -> DataFrame:
    """Events arriving after their reading-time window closed under a watermark delay."""
    return events.where(_late_flag(events, window_ms, delay_ms)).select(
        *KEY,
        "user_id",
        "time_ms",
        "arrival_ms",
        F.try_subtract(F.col("arrival_ms"), F.col("time_ms")).alias("lag_ms"),
    )


def late_arrival_report(events: DataFrame, window_ms: int = WINDOW_MS, delay_ms: int = WINDOW_MS) -> DataFrame:
    """Per user: events, late events and the largest arrival lag."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(_late_flag(events, window_ms, delay_ms)).alias("late"),
        F.max(F.try_subtract(F.col("arrival_ms"), F.col("time_ms"))).alias("max_lag_ms"),
    )


def clock_fault(time_ms: Column, arrival_ms: Column, ahead_ms: int = 60_000, stale_ms: int = MS_PER_DAY) -> Column:
    """``ahead`` for a time after the arrival, ``stale`` for one far before it, null for a sound clock."""
    return F.when(time_ms > arrival_ms + ahead_ms, F.lit("ahead")).when(time_ms < arrival_ms - stale_ms, F.lit("stale"))


def clock_fault_report(events: DataFrame, ahead_ms: int = 60_000, stale_ms: int = MS_PER_DAY) -> DataFrame:
    """Per user and kind: readings timed ahead of arrival, or far older than arrival."""
    kind = clock_fault(F.col("time_ms"), F.col("arrival_ms"), ahead_ms, stale_ms)
    return (
        events.select("user_id", "time_ms", kind.alias("kind"))
        .where(F.col("kind").isNotNull())
        .groupBy("user_id", "kind")
        .agg(F.count(F.lit(1)).alias("n"), F.min("time_ms").alias("min_time_ms"), F.max("time_ms").alias("max_time_ms"))
    )


def repeated_records(messages: DataFrame) -> DataFrame:
    """Record positions exported more than once, with the number of copies."""
    return (
        messages.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def repeated_readings(messages: DataFrame) -> DataFrame:
    """Bodies sent more than once by the same device and user, at different offsets.

    Groups compare key, user, chair (null matching null) and the body byte for byte.
    """
    records = distinct_records(
        messages.where(F.col("value").isNotNull()).select(*KEY, "key", "user_id", "chair_id", "value", "kafka_ts")
    )
    return (
        records.groupBy("key", "user_id", "chair_id", "value")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("kafka_ts").alias("first_arrival"),
            F.max("kafka_ts").alias("last_arrival"),
        )
        .where(F.col("records") > 1)
    )


def device_identity_conflicts(messages: DataFrame) -> DataFrame:
    """Device keys reported under two or more users, with their record counts."""
    records = distinct_records(
        messages.where(F.col("key").isNotNull() & F.col("user_id").isNotNull()).select(*KEY, "key", "user_id")
    )
    per_user = records.groupBy("key", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_user.groupBy("key")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("records"))
        .where(F.col("users") >= 2)
    )


def channel_daily_profile(messages: DataFrame) -> DataFrame:
    """Per user and UTC day of the reading: readings and the mean of every channel."""
    readings = decode_readings(messages)
    return readings.groupBy("user_id", utc_date(F.col("time_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in CHANNELS],
    )


def approx_active_users_hourly(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per reading hour: exact event count and a HyperLogLog++ estimate of distinct users."""
    return events.groupBy(floor_to(F.col("time_ms"), MS_PER_HOUR).alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"),
    )


def approx_lag_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per arrival day (UTC): events and approximate 50th, 95th and 99th percentiles of arrival lag."""
    lag = F.try_subtract(F.col("arrival_ms"), F.col("time_ms"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (
        events.groupBy(utc_date(F.col("arrival_ms")).alias("day"))
        .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
        .select(
            "day",
            "events",
            F.col("q")[0].alias("p50_ms"),
            F.col("q")[1].alias("p95_ms"),
            F.col("q")[2].alias("p99_ms"),
        )
    )


def daily_posture_mix(events: DataFrame) -> DataFrame:
    """Per user, UTC reading day and posture: readings and their share of the user's day."""
    from posturelab.operators.summary import window_stats
    from posturelab.config import POSTURE_IDS

    stats = window_stats(events, window_col="day", window_start=utc_date(F.col("time_ms")))
    ids = F.array(*[F.lit(i) for i in sorted(POSTURE_IDS)])
    pairs = F.arrays_zip(ids.alias("posture_id"), F.col("counts").alias("n"))
    return (
        stats.select("user_id", "day", "events", F.inline(pairs))
        .where(F.col("n") > 0)
        .select("user_id", "day", F.col("posture_id").cast("int"), "n", (F.col("n") / F.col("events")).alias("share"))
    )


def chair_sharing_report(messages: DataFrame) -> DataFrame:
    """Chairs whose records carry two or more users: users, records, first and last arrival.

    Shared chairs mix several bodies in one chair's readings, which matters for per-user
    calibration.  Records with no chair or no user are left out.
    """
    records = distinct_records(
        messages.where(F.col("chair_id").isNotNull() & F.col("user_id").isNotNull()).select(
            *KEY, "chair_id", "user_id", "kafka_ts"
        )
    )
    per_user = records.groupBy("chair_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("kafka_ts").alias("first"), F.max("kafka_ts").alias("last")
    )
    return (
        per_user.groupBy("chair_id")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("n").alias("records"),
            F.min("first").alias("first_arrival"),
            F.max("last").alias("last_arrival"),
        )
        .where(F.col("users") >= 2)
    )

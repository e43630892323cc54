"""Readings that arrived without a user, given to whoever was using the chair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posturelab.functions.timeutil import floor_div
from posturelab.operators.events import KEY, accepted, decode_messages
from posturelab.sources.archive import distinct_records
from posturelab.workspace import stage


def nearest_users(readings: DataFrame, reach_ms: int = 300_000, chunk_ms: int = 3_600_000) -> DataFrame:
    """For each chair and instant with a reading without a user: ``nearest``, the closest reading of the chair that has one.

    ``readings`` hold ``user_id``, ``chair_id`` and ``time_ms``. ``nearest`` holds the gap, time and user, and is null
    if no reading is within ``reach_ms``; of two equally near ones it is the earlier, then the one with the lowest user.

    Chairs are worked through in chunks of time.  A chunk holds each instant of a chair once, and sees the readings
    within reach of its borders, so its size depends on its length and not on the number of records.
    """
    time = F.col("time_ms")
    near = [F.try_subtract(time, F.lit(reach_ms)), time, F.try_add(time, F.lit(reach_ms))]
    known = (
        readings.where("user_id is not null and chair_id is not null")
        .groupBy("chair_id", "time_ms").agg(F.min("user_id").alias("user_id"))
        .withColumn("chunk", F.explode(F.array_distinct(F.array_compact(F.array(*[floor_div(t, chunk_ms) for t in near])))))
    )
    asked = readings.where("user_id is null and chair_id is not null").select("chair_id", "time_ms").distinct().select(
        "chair_id", "time_ms", F.lit(None).cast("bigint").alias("user_id"), floor_div(time, chunk_ms).alias("chunk")
    )
    chunk = Window.partitionBy("chair_id", "chunk")
    witness = F.when(F.col("user_id").isNotNull(), F.struct("time_ms", "user_id"))
    sides = known.unionByName(asked).select(
        "chair_id", "time_ms", "user_id",
        F.last(witness, ignorenulls=True).over(chunk.orderBy("time_ms")).alias("before"),
        F.last(witness, ignorenulls=True).over(chunk.orderBy(F.desc("time_ms"))).alias("after"),
    )

    def within_reach(side: str, gap: F.Column) -> F.Column:
        return F.when(gap <= reach_ms, F.struct(gap.alias("gap_ms"), F.col(f"{side}.time_ms"), F.col(f"{side}.user_id")))

    nearest = F.least(
        within_reach("before", F.try_subtract(time, F.col("before.time_ms"))),
        within_reach("after", F.try_subtract(F.col("after.time_ms"), time)),
    )
    return sides.where("user_id is null").select("chair_id", "time_ms", nearest.alias("nearest"))


def recover_missing_users(messages: DataFrame, reach_ms: int = 300_000) -> DataFrame:
    """One row per accepted record without a user: the user of the nearest reading of the same chair, and the gap.

    Only readings at most ``reach_ms`` away count.  Without any, the record stays with user 1 and the gap is null.
    """
    readings = stage(
        distinct_records(accepted(decode_messages(messages)).select(*KEY, "user_id", "chair_id", "time_ms")), "chair-readings"
    )
    lost = readings.where("user_id is null").drop("user_id")
    return lost.join(nearest_users(readings, reach_ms), ["chair_id", "time_ms"], "left").select(
        *KEY, "chair_id", "time_ms",
        F.coalesce("nearest.user_id", F.lit(1)).cast("bigint").alias("recovered_user_id"),
        F.col("nearest.gap_ms").alias("gap_ms"),
    )

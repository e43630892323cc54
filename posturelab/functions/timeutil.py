"""Time arithmetic on epoch-millisecond longs that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Largest |epoch ms| that a Spark TIMESTAMP (microseconds in a long) can hold.
_MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def floor_to(ms: Column, step_ms: int) -> Column:
    """``ms`` rounded down (toward minus infinity) to a multiple of ``step_ms``.

    Long arithmetic only; null instead of an overflow at the very bottom of the range.
    """
    return F.try_subtract(ms, F.pmod(ms, F.lit(step_ms).cast("bigint")))


def floor_div(ms: Column, step: int) -> Column:
    """Exact floor division of a long by a positive constant."""
    return F.floor(ms.cast("decimal(20,0)") / F.lit(step)).try_cast("bigint")


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond long."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).try_cast("int"))


def utc_hour(ms: Column) -> Column:
    """UTC hour of day, 0 to 23, of an epoch-millisecond long."""
    return F.pmod(floor_div(ms, MS_PER_HOUR), F.lit(24)).cast("int")


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP instant (sub-millisecond digits truncated)."""
    return F.unix_millis(ts)


def instant_of(ms: Column) -> Column:
    """TIMESTAMP instant of an epoch-millisecond long; null where it cannot be represented."""
    return F.when(ms.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), F.timestamp_millis(ms))

"""Builders of small message frames and row comparison helpers for the tests."""

from __future__ import annotations

import datetime
import decimal
import json
from collections import Counter

from posturelab.sources.archive import MESSAGE_SCHEMA

UTC = datetime.timezone.utc
BASE_MS = 1_704_067_200_000  # 2024-01-01T00:00:00Z, a multiple of two minutes


def reading(posture_template: dict, time_ms: int) -> str:
    return json.dumps({**posture_template, "time": time_ms}, separators=(",", ":"))


# Made-up channel values that the rules classify as each posture id (no id 6: it is unreachable).
TEMPLATES = {
    1: dict(pressure_one=800, pressure_two=800, pressure_three=800, pressure_four=800, distance_one=20, distance_two=20, angle=100),
    2: dict(pressure_one=1010, pressure_two=1010, pressure_three=1010, pressure_four=1010, distance_one=5, distance_two=5, angle=100),
    3: dict(pressure_one=1010, pressure_two=1010, pressure_three=1010, pressure_four=1010, distance_one=5, distance_two=5, angle=130),
    4: dict(pressure_one=100, pressure_two=100, pressure_three=100, pressure_four=1010, distance_one=40, distance_two=40, angle=100),
    5: dict(pressure_one=100, pressure_two=1010, pressure_three=1010, pressure_four=1010, distance_one=40, distance_two=5, angle=100),
    7: dict(pressure_one=1010, pressure_two=100, pressure_three=100, pressure_four=1010, distance_one=5, distance_two=40, angle=100),
    8: dict(pressure_one=0, pressure_two=0, pressure_three=0, pressure_four=0, distance_one=80, distance_two=80, angle=90),
}


def messages(spark, rows):
    """Message frame from dicts with keys value, user_id, offset, arrival_ms (and optional key, chair_id, partition)."""
    data = []
    for i, r in enumerate(rows):
        arrival = r.get("arrival_ms", BASE_MS)
        data.append(
            (
                r.get("topic", "seat-telemetry"),
                r.get("partition", 0),
                r.get("offset", i),
                datetime.datetime.fromtimestamp(arrival / 1000, tz=UTC),
                r.get("key", "sc-test"),
                r.get("value"),
                r.get("user_id", 1),
                r.get("chair_id", 1),
            )
        )
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def posture_messages(spark, readings, user_id=1, arrival_offset_ms=0):
    """Messages for (posture_id, seconds) pairs, seconds counted from BASE_MS."""
    rows = []
    for i, (pid, sec) in enumerate(readings):
        t = BASE_MS + sec * 1000
        rows.append(dict(value=reading(TEMPLATES[pid], t), user_id=user_id, offset=i, arrival_ms=t + arrival_offset_ms))
    return messages(spark, rows)


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=UTC)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)

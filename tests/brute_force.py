"""Plain-Python restatements of the decoding and rule semantics, used as independent expectations.

They favour obviousness over speed and share no code with the library.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

FIELDS = ["pressure_one", "pressure_two", "pressure_three", "pressure_four",
          "distance_one", "distance_two", "angle", "time"]
INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
_NUMBER_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def _reject_constant(name):
    raise ValueError(name)


def _as_number(v):
    """Truncated integer value of a JSON value, or None when it is not a number."""
    if isinstance(v, bool) or isinstance(v, (list, dict)):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")):
            return None
        return int(Decimal(repr(v)))
    if isinstance(v, str):
        if not _NUMBER_TEXT.match(v):
            return None
        try:
            return int(Decimal(v.strip()))
        except (InvalidOperation, ValueError):
            return None
    return None


def decode(body):
    """(reason, values, defaulted) for one message body; values is None when rejected."""
    if body is None:
        return "malformed", None, None
    text = body.lstrip(" \t\n\r")
    if not text.startswith("{"):
        return "malformed", None, None
    try:
        pairs, _ = json.JSONDecoder(object_pairs_hook=lambda p: p, parse_constant=_reject_constant).raw_decode(text)
    except (ValueError, RecursionError):
        return "malformed", None, None
    if not isinstance(pairs, list):
        return "malformed", None, None
    if any(k not in FIELDS for k, _ in pairs):
        return "unknown_field", None, None
    last = {}
    for k, v in pairs:
        last[k] = v
    values, defaulted = {}, []
    for f in FIELDS:
        v = last.get(f)
        if v is None or v == "":
            values[f] = 0
            defaulted.append(f)
            continue
        n = _as_number(v)
        lo, hi = INT64 if f == "time" else INT32
        if n is None or not (lo <= n <= hi):
            return "bad_value", None, None
        values[f] = n
    return None, values, defaulted


def classify(v):
    t, b, l, e = v["pressure_one"], v["pressure_two"], v["pressure_three"], v["pressure_four"]
    u, d, a = v["distance_one"], v["distance_two"], v["angle"]
    if t < 200 and b < 200 and l < 200 and e < 200:
        return 8
    if t > 1000 and b > 1000 and l > 1000 and e > 1000 and a > 120:
        return 3
    if t < 600 and b > 1000 and l > 1000 and e > 1000 and u > 30 and d < 10:
        return 5
    if t > 1000 and e > 1000 and b < 600 and l < 600:
        return 7
    if t < 600 and b < 600 and l < 600 and e > 1000:
        return 4
    if t > 1000 and b > 1000 and l > 1000 and e > 1000:
        return 2
    return 1

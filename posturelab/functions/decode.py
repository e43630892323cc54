"""Decoding and validation of reading messages with one JSON parse per message.

A body is accepted when it is one JSON object with double-quoted names (text after
its closing brace is ignored), every name is one of the eight reading fields
(case-sensitive), and every value is null, an empty string, a number, or a string
holding a number whose value truncated toward zero fits the field's integer type
(32 bits for the channels, 64 bits for ``time``).  A name given twice takes its
last value; absent, null and empty values read as 0.

Rejected bodies get the first reason that applies:

* ``malformed``: SQL NULL, empty text, or not one JSON object with double-quoted
  names (the text ``null``, arrays, truncated text, single quotes ...);
* ``unknown_field``: a name outside the eight reading fields;
* ``bad_value``: a value that is true/false, an array, an object, a string not
  holding a number, or a number out of range.

The body is parsed once, as ``map<string,string>``: Spark keeps every name/value
pair in document order (duplicates included) and gives scalar, array and object
values as their JSON text.  Looking names up in the reversed key array yields the
last occurrence of a name.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posturelab.config import READING_FIELDS

MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
BAD_VALUE = "bad_value"
REASONS = (MALFORMED, UNKNOWN_FIELD, BAD_VALUE)

# Strict JSON: no single quotes, no NaN/Infinity tokens (the other relaxations of
# Spark's JSON reader are off by default).
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Every accepted number passes through this type, so fractions truncate toward zero
# and out-of-range values become null instead of failing under ANSI mode.
_NUMBER_TYPE = "decimal(38,18)"
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_body(value: Column) -> Column:
    """The message body as ``map<string,string>``; null when it is not one JSON object."""
    return F.from_json(value, "map<string,string>", JSON_OPTIONS)


def _exact_number(text: Column) -> Column:
    """Value of a field's text as a long, truncated toward zero; null when it is not a number in range.

    A double shows the magnitude first: numbers below 1 read as 0, and a huge exponent never reaches the
    exact decimal, which would spell out all its digits.
    """
    size = F.abs(text.try_cast("double"))
    return (
        F.when(size < 1, F.when(text.rlike(_NUMBER), F.lit(0)))
        .when(size < 1e20, text.try_cast(_NUMBER_TYPE).try_cast("bigint"))
        .cast("bigint")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_decode(
    df: DataFrame, value_col: str = "value", fields: Sequence[str] = READING_FIELDS, lenient: bool = False
) -> DataFrame:
    """``df`` plus ``reason``, ``defaulted`` and one column per reading field.

    With ``lenient``, names match whatever the case of their ASCII letters, and fields
    whose names are still unknown are ignored with their values.

    ``reason`` is null for an accepted body.  ``defaulted`` lists the fields read as
    0, in field order.  Channels are ``int`` and ``time`` is ``bigint``, defaults
    applied; values of rejected bodies are meaningless.

    Plan shape: the parse, the per-field texts and the per-field numbers are each
    their own projection, so every expression is evaluated once per row; the final
    decode is emitted through a one-element ``inline`` over plain column
    references.  A later filter on ``reason`` therefore cannot be pushed below the
    generator and re-evaluate the parse.
    """
    cols = df.columns
    body = F.col("_body")
    parsed = df.select(*cols, parse_body(F.col(value_col)).alias("_body"))
    names = F.transform(F.map_keys(body), _ascii_lower) if lenient else F.map_keys(body)
    parsed = parsed.select(
        *cols,
        "_body",
        F.reverse(names).alias("_keys_last_first"),
        F.reverse(F.map_values("_body")).alias("_values_last_first"),
    )
    places = parsed.select(
        *cols,
        "_body",
        "_values_last_first",
        *[F.array_position("_keys_last_first", F.lit(n)).cast("int").alias(f"_place_{n}") for n in READING_FIELDS],
    )
    # Names are compared one by one only where there are more of them than known ones that were found.
    found = reduce(add, [F.when(F.col(f"_place_{n}") > 0, 1).otherwise(0) for n in READING_FIELDS])
    others = F.size(F.array_except(F.map_keys(body), F.array(*[F.lit(f) for f in READING_FIELDS]))) > 0
    unknown = F.lit(False) if lenient else F.when(F.size("_values_last_first") != found, others).otherwise(F.lit(False))
    texts = places.select(
        *cols,
        body.isNull().alias("_malformed"),
        unknown.alias("_unknown"),
        *[F.get("_values_last_first", F.col(f"_place_{n}") - 1).alias(f"_text_{n}") for n in fields],
    )
    # Nearly all numbers are plain integers, which the string cast takes.  Rows with any other text go through the exact
    # rules, as one function over an array: spelled out for each field, they would make the generated method too
    # large for the JVM to compile.
    kind = {n: "bigint" if n == "time" else "int" for n in fields}
    plain = texts.select(
        *cols,
        "_malformed",
        "_unknown",
        *[f"_text_{n}" for n in fields],
        *[F.coalesce(F.col(f"_text_{n}") == F.lit(""), F.lit(True)).alias(f"_blank_{n}") for n in fields],
        *[F.col(f"_text_{n}").try_cast(kind[n]).alias(f"_plain_{n}") for n in fields],
    )
    odd = reduce(or_, [~F.col(f"_blank_{n}") & F.col(f"_plain_{n}").isNull() for n in fields])
    exact = plain.withColumn("_exact", F.when(odd, F.transform(F.array(*[f"_text_{n}" for n in fields]), _exact_number)))
    numbers = exact.select(
        *cols,
        "_malformed",
        "_unknown",
        *[f"_blank_{n}" for n in fields],
        *[F.coalesce(f"_plain_{n}", F.get("_exact", F.lit(i)).try_cast(kind[n])).alias(f"_num_{n}") for i, n in enumerate(fields)],
    )
    any_bad = reduce(or_, [~F.col(f"_blank_{n}") & F.col(f"_num_{n}").isNull() for n in fields])
    reason = (
        F.when(F.col("_malformed"), F.lit(MALFORMED))
        .when(F.col("_unknown"), F.lit(UNKNOWN_FIELD))
        .when(any_bad, F.lit(BAD_VALUE))
    )
    defaulted = F.array_compact(F.array(*[F.when(F.col(f"_blank_{n}"), F.lit(n)) for n in fields]))
    decoded = F.struct(
        reason.alias("reason"),
        F.when(reduce(or_, [F.col(f"_blank_{n}") for n in fields]), defaulted).otherwise(F.array().cast("array<string>")).alias("defaulted"),
        *[
            F.when(F.col(f"_blank_{n}"), F.lit(0).cast("bigint" if n == "time" else "int")).otherwise(F.col(f"_num_{n}")).alias(n)
            for n in fields
        ],
    )
    return numbers.select(*cols, F.inline(F.array(decoded)))

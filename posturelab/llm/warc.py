"""Writes web pages to WARC archives and reads archives back in parallel.

A record may hold anything, even text that looks like the start of a record.  A task that begins in
the middle of an archive cannot tell the two apart.  So tasks first list all candidates, each with the
offset at which its successor would start by its stated length.  The true records are those on the
chain that begins at the start of the file.  Each task shortens the chains within its own part of
the file; pointer jumping over what is left finds where the true chain enters every part, in a
number of rounds that grows with the logarithm of the file's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posturelab.workspace import stage

MAGIC = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
#: Ends one record and starts the next; the reader cuts archives here.
BORDER = BLANK + MAGIC
_PART = ["path", "part"]


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    sha = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(sha, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), digits, letters)


def write(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> None:
    """Writes one record per page to archives in ``folder``, which must not exist yet.

    Reads ``page_id`` (unique, not null), ``url`` and ``html``; null html is an empty payload.  Of pages with equal
    payloads of at least ``revisit_bytes`` bytes, the one with the largest id becomes a response with the
    payload; the others become revisits that refer to it.  All other pages are responses.
    """
    rows = pages.select("page_id", F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload"))).withColumn("size", F.octet_length("payload"))
    firsts = rows.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    firsts = stage(firsts.where("n > 1").select("digest", "first"), "repeated-payloads")
    joined = rows.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(BLANK))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    identity = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    header = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), identity(F.col("page_id")),
        F.lit("\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", ""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), identity(F.col("first"))
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(BLANK),
    )
    joined.select(F.concat(header, block).alias("value")).write.option("lineSep", BLANK).text(folder)


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Archives cut at every border: ``path``, ``part`` (where the reading task's part of the file begins) and ``value``."""
    lines = spark.read.option("lineSep", BORDER).text(folder)
    return lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"), "value")


def _field(header: Column, name: str) -> Column:
    """Value of a header line; empty if there is none."""
    return F.regexp_extract(header, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)


def _head(value: Column) -> Column:
    """Header lines at the start of a chunk, which may end at the chunk's end."""
    return F.substring_index(value, BLANK, 1)


def _placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds ``at``, the bytes of the same part before each chunk; the chunks of a part come in order."""
    part, end = None, 0
    for batch in batches:
        at = np.zeros(len(batch), np.int64)
        for i, (path, begin, size) in enumerate(zip(batch["path"], batch["part"], batch["size"])):
            if (path, begin) != part:
                part, end = (path, begin), 0
            at[i] = end
            end += size + len(BORDER)
        yield batch.assign(at=at)


def _next_places(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Number of the chunk that starts where each chunk's successor should; the number of chunks if none does."""
    to = np.searchsorted(at, after)
    return np.where(np.append(at, -1)[to] == after, to, len(at))


def _exits(rows: pd.DataFrame) -> pd.DataFrame:
    """For each chunk of one part, where the chain through it leaves the part (null: it breaks off)."""
    rows = rows.sort_values("start")
    start, after = rows["start"].to_numpy(), rows["after"].to_numpy()
    to = _next_places(start, after)
    last = np.where(to < len(start), to, np.arange(len(start)))
    while (last[last] != last).any():
        last = last[last]
    leaves = after[last]
    return pd.DataFrame({"path": rows["path"], "start": start, "leaves": np.where(leaves > start[-1], leaves, -1)})


def _rejects(rows: pd.DataFrame) -> pd.DataFrame:
    """Chunks of one part that are no records, each with the record before it (-1: in an earlier part).

    The last row has the part's last record (-1: none) as ``owner`` and no chunk.
    """
    rows = rows.sort_values("start")
    start, after = rows["start"].to_numpy(), rows["after"].to_numpy()
    to = _next_places(start, after)
    true = np.zeros(len(start), bool)
    at = int(np.searchsorted(start, rows["entry"].iloc[0])) if rows["entry"].iloc[0] >= 0 else len(start)
    while at < len(start):
        true[at] = True
        at = to[at]
    owner = np.maximum.accumulate(np.where(true, start, -1))
    false = np.flatnonzero(~true)
    return pd.DataFrame({
        "path": rows["path"].iloc[0], "part": rows["part"].iloc[0],
        "at": np.append(rows["at"].to_numpy()[false], -1), "start": np.append(start[false], -1), "owner": np.append(owner[false], owner[-1]),
    })


def _entries(candidates: DataFrame) -> DataFrame:
    """Where the chain from each file's start enters its parts: ``path`` and ``start``."""
    exits = candidates.groupBy(*_PART).applyInPandas(_exits, "path string, start long, leaves long")
    exits = stage(exits, "chain-exits")
    entered = exits.where("leaves >= 0").select("path", F.col("leaves").alias("start")).union(exits.where("start = 0").select("path", "start"))
    jumps = stage(exits.join(entered.distinct(), ["path", "start"]), "chain-jumps")
    reached = jumps.where("start = 0").select("path", "start")
    while True:
        onward = reached.join(jumps, ["path", "start"]).where("leaves >= 0").select("path", F.col("leaves").alias("start"))
        more = stage(reached.union(onward).distinct(), "chain-entries")
        further = jumps.toDF("path", "leaves", "next")
        jumps = stage(jumps.where("leaves >= 0").join(further, ["path", "leaves"]).select("path", "start", F.col("next").alias("leaves")), "chain-jumps")
        if jumps.isEmpty():
            return more.join(exits.select("path", "start"), ["path", "start"])
        reached = more


def _cut_records(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks of records whose content was cut: ``path``, ``part``, ``at``, ``start``, and ``owner``, where the record starts."""
    value = F.col("value")
    length = F.expr("try_cast(length as long)")
    candidates = (
        _chunks(spark, folder)
        .select(*_PART, F.octet_length(value).alias("size"), F.octet_length(_head(value)).alias("head"), _field(_head(value), "Content-Length").alias("length"))
        .select(*_PART, "size", F.coalesce(F.col("head") + len(BLANK) + length + len(BORDER), F.lit(-1)).cast("long").alias("reach"))
        .mapInPandas(_placed, "path string, part long, size int, reach long, at long")
    )
    candidates = stage(candidates, "record-candidates")
    parts = candidates.groupBy(*_PART).agg(F.sum(F.col("size") + len(BORDER)).alias("bytes"))
    # The chunks of a file follow each other without gaps, so earlier parts tell where a part's first chunk starts.
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = stage(parts.select(*_PART, F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("begins")), "archive-parts")
    start = F.col("begins") + F.col("at")
    candidates = candidates.join(begins, _PART).select(*_PART, "at", start.alias("start"), F.when(F.col("reach") >= 0, start + F.col("reach")).otherwise(-1).alias("after"))
    entries = _entries(candidates).withColumn("first", F.lit(True))
    marked = candidates.join(entries, ["path", "start"], "left")
    entry = marked.groupBy(*_PART).agg(F.coalesce(F.min(F.when(F.col("first"), F.col("start"))), F.lit(-1)).alias("entry"))
    found = candidates.join(entry, _PART).groupBy(*_PART).applyInPandas(_rejects, "path string, part long, at long, start long, owner long")
    found = stage(found, "false-starts")
    last = found.where("at < 0").select(*_PART, F.max("owner").over(before).alias("earlier"))
    owner = F.when(F.col("owner") >= 0, F.col("owner")).otherwise(F.col("earlier"))
    false = found.where("at >= 0").join(last, _PART).select(*_PART, "at", "start", owner.alias("owner")).where("owner >= 0")
    heads = false.select("path", F.col("owner").alias("start")).distinct().join(candidates, ["path", "start"])
    return stage(false.union(heads.select(*_PART, "at", "start", F.col("start").alias("owner"))), "cut-records")


def _records(text: DataFrame) -> DataFrame:
    """Parses whole records in the column ``value``."""
    head = _head(F.col("value"))
    rows = text.select(
        head.alias("head"),
        # What follows the header; the last record of a file still has its closing blank lines.
        F.expr(f"substr(value, length(substring_index(value, '{BLANK}', 1)) + {len(BLANK) + 1})").alias("rest"),
    ).where(F.octet_length("head") > 0)
    rows = rows.withColumn("length", F.expr("try_cast(regexp_extract(head, '(?im)^Content-Length:[ \\\\t]*([0-9]+)', 1) as long)"))
    block = F.when(F.octet_length("rest") > F.col("length"), F.expr(f"left(rest, length(rest) - {len(BLANK)})")).otherwise(F.col("rest"))
    rows = rows.withColumn("block", block)
    http = F.substring_index("block", BLANK, 1)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?[0-9]+)>", 1)
    kind = _field(F.col("head"), "WARC-Type")
    refers = number(_field(F.col("head"), "WARC-Refers-To"))
    return rows.select(
        number(_field(F.col("head"), "WARC-Record-ID")).cast("long").alias("page_id"),
        _field(F.col("head"), "WARC-Target-URI").alias("url"),
        kind.alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"),
        F.regexp_replace(_field(F.col("head"), "WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        F.expr(f"try_cast(regexp_extract(substring_index(block, '{BLANK}', 1), '(?im)^Content-Length:[ \\\\t]*([0-9]+)', 1) as long)").alias("payload_bytes"),
        F.when(kind != "revisit", F.expr(f"substr(block, length(substring_index(block, '{BLANK}', 1)) + {len(BLANK) + 1})")).alias("payload"),
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the archives that ``write`` has written to ``folder``.

    Returns one row per record: ``page_id``, ``url``, ``record_type``, ``refers_to`` (null for responses),
    ``payload_digest``, ``payload_bytes`` (both of the full payload) and ``payload`` (null for revisits).  Text in a
    payload that looks like a record is part of the payload.  A folder without records gives an empty
    result.
    """
    chunks, cut = _chunks(spark, folder), _cut_records(spark, folder)
    if cut.isEmpty():
        return _records(chunks)
    placed = chunks.withColumn("size", F.octet_length("value")).mapInPandas(
        _placed, "path string, part long, value string, size int, at long"
    )
    placed = placed.join(cut, [*_PART, "at"], "left")
    # Each record that was cut is put together again; it has no more pieces than its own text.
    pieces = F.array_sort(F.collect_list(F.struct("start", "value")))["value"]
    whole = placed.where("owner is not null").groupBy("path", "owner").agg(F.concat_ws(BORDER, pieces).alias("value"))
    return _records(placed.where("owner is null").select("value").union(whole.select("value")))

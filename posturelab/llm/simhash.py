"""SimHash near-duplicate detection over a Gray-order hierarchical index.

A document's fingerprint sums up its word shingles in 64 bits, so that similar texts differ
in few bits.  Two fingerprints within ``max_distance`` bits are linked, and linked documents
form groups of near copies.

Finding the links takes two steps:

* Routing.  Cut into ``max_distance + 1`` blocks, two linked fingerprints agree in at least
  one whole block, so each fingerprint is sent to one group for each of its blocks.  A group
  with more than ``group_limit`` fingerprints is cut again by the same rule over the bits on
  which its members may still differ, until no group is large: no task ever gets a large
  group, and no link is lost.
* Index.  Within its task, each group is sorted by Gray rank, which puts fingerprints with
  few differing bits side by side.  Neighbours are bundled into nodes, nodes into upper
  nodes; a node keeps the bits that all fingerprints below it share and that its parent
  does not keep yet.  A search sums up the differences on its way down and leaves a whole
  node as soon as they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posturelab.llm.components import connected_components, forest_labels, whole_groups
from posturelab.workspace import stage

BITS = 64
#: Children of a node of the index.
FAN_OUT = 8
#: Pairs of a fingerprint and a node that a search holds at once.
FRONTIER = 2_000_000
#: Fingerprints of whole groups that a task indexes together.
INDEXED_AT_ONCE = 100_000
#: Shingle hashes of one text that are unpacked into bits at once.
HASHES_AT_ONCE = 65_536


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text with fewer
    words than a shingle is one shingle; one without words has the fingerprint zero.  A bit
    is set if more than half of the shingle hashes (XXH64, seed 42) have it, repeats counted.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle_words)))]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(shingles), HASHES_AT_ONCE):
        part = shingles[at : at + HASHES_AT_ONCE]
        hashes = np.fromiter((digest(s, 42) for s in part), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(shingles), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``code`` (signed 64-bit fingerprint) of every document."""

    @F.pandas_udf("long")
    def code(text: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in text], dtype="int64")

    return docs.select("doc_id", code(F.col("text").cast("string")).alias("code"))


def _gray_rank(code: Column) -> Column:
    """Place of a code in Gray order, in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _split_mask(free: list[int], parts: int) -> list[tuple[int, list[int]]]:
    """Cuts free bit positions into near-equal blocks: the mask of each block, and the bits free besides it."""
    out = []
    for i in range(parts):
        block = free[i * len(free) // parts : (i + 1) * len(free) // parts]
        out.append((sum(1 << b for b in block), [b for b in free if b not in block]))
    return out


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _routes(codes: DataFrame, max_distance: int, group_limit: int) -> DataFrame:
    """Rows ``mask, value, code, rep``: every code in each group it is compared in.

    The members of a group agree on the bits of ``mask``, which is what ``value`` holds.
    """
    parts = max_distance + 1
    masks = {0: list(range(BITS))}  # fixed bits of a group: the bits still free
    rows = codes.select(F.lit(0).cast("long").alias("mask"), F.lit(0).cast("long").alias("value"), "code", "rep")
    large = None
    while True:
        finer = {}
        cases = []
        for mask, free in masks.items():
            cuts = [(mask | cut, rest) for cut, rest in _split_mask(free, parts)]
            finer.update(cuts)
            cases.append((mask, F.array(*[F.lit(_signed(m)).cast("long") for m, _ in cuts])))
        refined = F.create_map(*[x for mask, cuts in cases for x in (F.lit(_signed(mask)).cast("long"), cuts)])
        if large is None:
            split, done = rows, None
        else:
            rows = stage(rows, "routes")
            marked = rows.join(large.withColumn("large", F.lit(True)), ["mask", "value"], "left")
            split, done = marked.where("large"), marked.where("large is null").select(*rows.columns)
        finer_groups = F.transform(
            refined[F.col("mask")], lambda m: F.struct(m.alias("mask"), m.bitwiseAND(F.col("code")).alias("value"))
        )
        split = split.select(F.inline(finer_groups), "code", "rep")
        rows = split if done is None else done.union(split)
        masks = finer
        # Codes are distinct: groups whose free bits allow no more than the limit cannot be large.
        if all(1 << len(free) <= group_limit for free in masks.values()) or any(len(f) < parts for f in masks.values()):
            return rows
        counts = rows.groupBy("mask", "value").count().where(F.col("count") > group_limit)
        counts = counts.where(F.col("mask").isin([_signed(m) for m in masks]))
        large = stage(counts.select("mask", "value"), "large-groups")
        if large.isEmpty():
            return rows


def _index(codes: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of the index from the leaves up, over codes sorted by group and Gray rank.

    A level has, for each node, the shared bits, their pattern, the first child, and the
    number of children.  At the top level each group has one node.
    """
    low, high, owner = codes, codes, group
    levels = [(np.full(len(codes), ~np.uint64(0)), codes, np.arange(len(codes)), np.zeros(len(codes), np.int64))]
    while True:
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        if len(starts) == len(owner) and len(levels) > 1:
            return levels
        place = np.arange(len(owner)) - np.repeat(starts, np.diff(np.r_[starts, len(owner)]))
        first = np.flatnonzero(place % FAN_OUT == 0)
        low, high = np.bitwise_and.reduceat(low, first), np.bitwise_or.reduceat(high, first)
        levels.append((~(low ^ high), low, first, np.diff(np.r_[first, len(owner)])))
        owner = owner[first]


def _expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each count c, c times its row number, and beside that 0 to c-1."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def linked_pairs(codes: np.ndarray, group: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places i < j of codes of the same group within ``max_distance`` bits, found through the index.

    ``codes`` is sorted by group and Gray rank.
    """
    levels = _index(codes, group)
    root = np.cumsum(np.r_[0, (group[1:] != group[:-1]).astype(np.int64)])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    # Each entry waits to be searched: queries, their nodes, differences so far, level.
    waiting = [(np.arange(len(codes)), root, np.zeros(len(codes), np.uint8), len(levels) - 1, np.zeros(len(codes), np.uint64))]
    while waiting:
        query, node, apart, level, known = waiting.pop()
        if len(query) > FRONTIER:
            for part in np.array_split(np.arange(len(query)), len(query) // FRONTIER + 1):
                waiting.append((query[part], node[part], apart[part], level, known[part]))
            continue
        shared, pattern, first, children = levels[level]
        own = shared[node] & ~known
        apart = apart + np.bitwise_count((codes[query] ^ pattern[node]) & own)
        near = apart <= max_distance
        query, node, apart = query[near], node[near], apart[near]
        if level == 0:
            later = node > query
            found.append((query[later], node[later]))
        elif len(query):
            row, nth = _expand(children[node])
            waiting.append((query[row], first[node[row]] + nth, apart[row], level - 1, shared[node[row]]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _searched(max_distance: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["mask", "value"], INDEXED_AT_ONCE):
            if len(rows) < 2:
                continue
            mask, value = rows["mask"].to_numpy(), rows["value"].to_numpy()
            rep, codes = rows["rep"].to_numpy(), rows["code"].to_numpy().astype(np.int64).view(np.uint64)
            group = np.cumsum(np.r_[0, ((mask[1:] != mask[:-1]) | (value[1:] != value[:-1])).astype(np.int64)])
            a, b = linked_pairs(codes, group, max_distance)
            label = forest_labels(a, b, len(rows))
            moved = np.flatnonzero(label != np.arange(len(rows)))
            if len(moved):
                yield pd.DataFrame({"a": rep[moved], "b": rep[label[moved]]})

    return search


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, group_limit: int = 1000) -> DataFrame:
    """Groups documents whose SimHash fingerprints are linked by steps of at most ``max_distance`` bits.

    Reads ``doc_id`` (unique, not null) and ``text`` of ``docs``; other columns are ignored.  Returns
    one row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of its group, its own if it has no copy.  A
    null or empty text has the fingerprint zero, linked like any other.  An empty table gives
    an empty result.

    Equal fingerprints are one entry of the search, however many documents share them, and
    a task hands on at most one link per fingerprint and group.
    """
    marked = stage(fingerprints(docs, shingle_words), "fingerprints")
    codes = stage(marked.groupBy("code").agg(F.min("doc_id").alias("rep")), "codes")
    routed = _routes(codes, max_distance, group_limit)
    links = (
        routed.repartition("mask", "value")
        .sortWithinPartitions("mask", "value", _gray_rank(F.col("code")))
        .select("mask", "value", "code", "rep")
        .mapInPandas(_searched(max_distance), "a long, b long")
    )
    groups = connected_components(links)
    owners = stage(
        codes.join(groups, codes.rep == groups.node, "left").select(
            "code", F.coalesce("component", "rep").alias("component_id")
        ),
        "code-groups",
    )
    return marked.join(owners, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest ``doc_id`` stays, whole."""
    groups = near_duplicates(docs, shingle_words, max_distance)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")

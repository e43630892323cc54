"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by the reference points (pivots) that are nearest to it, in order.  Close
vectors see the same pivots near them, so two vectors are compared only if they share at least
``shared`` of their ``nearest`` pivots.  The inverted lists are kept by sets of ``shared`` pivots: a list
holds exactly the vectors that have these pivots in common.  Every pair of a list is then checked
by its cosine.  Long lists are cut into blocks, and each pair of blocks is one small piece
of work, so a group of copies of any size spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posturelab.llm.components import connected_components, forest_labels, whole_groups
from posturelab.workspace import stage


def _units(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # keeps squares of very large or small numbers in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors that have a direction: no null, none without length, no component that is null or not finite."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return vectors.where(f"embedding is not null and {finite} and exists(embedding, x -> x <> 0)")


def _apart(units: np.ndarray, number: int, limit: float) -> np.ndarray:
    """At most ``number`` of the vectors, taken in order, of which no two have a cosine of ``limit`` or more."""
    taken = [0]
    for i in range(1, len(units)):
        if len(taken) == number:
            break
        if (units[taken] @ units[i]).max() < limit:
            taken.append(i)
    return units[taken]


def near_duplicates(
    vectors: DataFrame, cosine: float = 0.95, pivots: int | None = None, nearest: int = 5, shared: int = 2, block: int = 1000
) -> DataFrame:
    """Links vectors whose cosine is at least ``cosine`` and groups them by their links.

    Reads ``vec_id`` (unique, not null) and ``embedding`` of ``vectors``.  Returns one row per vector: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest ``vec_id`` reachable by links, itself
    included) and ``kept`` (whether it is that one).  Vectors that are null, zero, or hold null or
    non-finite components have no links; nor have vectors of different lengths with each other.  An empty
    table gives an empty result.

    The pivots are at most ``pivots`` vectors of each length, drawn by a hash of their ids; every vector is indexed.  By
    default their number grows with the cube root of the table, so that lists stay short and the pivots fit in memory.
    They lie apart by twice the angle of a link or more.  Were there many in one group of near copies, small
    differences would decide which of them are nearest, and its members would share too few.
    """
    # Vectors travel as they are stored and are scaled where they are compared.
    kind = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    width = np.dtype(np.float32 if kind == "float" else np.float64)
    twice = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    given = vectors.select("vec_id", F.col("embedding").cast(f"array<{kind}>").alias("embedding"))
    # Equal vectors are one entry of the index, with their number as its weight.
    distinct = stage(
        _usable(given).groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")).select("rep", "copies", "embedding"),
        "vectors",
    )
    pivots = pivots or max(128, int(28 * distinct.count() ** (1 / 3)))
    points = distinct.orderBy(F.xxhash64("rep"), "rep").limit(4 * pivots).select("embedding").toPandas()["embedding"]
    apart = max(2 * cosine**2 - 1, 0.5)
    by_size = {n: _apart(_units(np.stack(own)), pivots, apart) for n, own in points.groupby(points.map(len))}

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                given = np.stack(rows["embedding"]).astype(width)
                near = np.zeros((len(rows), 0), np.int64)
                if size in by_size:
                    far = -(_units(given) @ by_size[size].T)
                    near = np.argpartition(far, min(nearest, far.shape[1]) - 1, axis=1)[:, :nearest]
                near = np.sort(near, axis=1)
                sets = list(combinations(range(near.shape[1]), min(shared, near.shape[1])))
                for chosen in sets:
                    key = np.full(len(rows), size, np.int64)
                    for place in chosen:
                        key = key * (pivots + 1) + near[:, place]
                    yield pd.DataFrame({
                        "list": key, "rep": rows["rep"].to_numpy(), "copies": rows["copies"].to_numpy(),
                        "near": list(near.astype(np.int32)), "vector": [v.tobytes() for v in given],
                    })

    entries = distinct.mapInPandas(described, "list long, rep long, copies long, near array<int>, vector binary")
    long = entries.groupBy("list").count().where(F.col("count") > block)
    long = stage(long.select("list", F.ceil(F.col("count") / block).cast("int").alias("blocks")), "long-lists")
    own = F.pmod(F.xxhash64("rep"), F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = (
        entries.join(long, "list", "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
        .select("list", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "rep", "copies", "near", "vector")
    )

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["list", "low", "high"], 20_000):
            keys = rows[["list", "low", "high"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
            ends = np.r_[starts[1:], len(rows)]
            rep, copies, side = (rows[c].to_numpy() for c in ("rep", "copies", "own"))
            near, vector = rows["near"].to_numpy(), rows["vector"].to_numpy()
            found = []
            for begin, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                a, b = _close(vector[begin:end], near[begin:end], keys[begin], side[begin:end])
                if len(a):
                    found.append((a + begin, b + begin))
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
                label = forest_labels(a, b, len(rows))
                hit = np.flatnonzero(links)
                out = pd.DataFrame({"rep": rep[hit], "root": rep[label[hit]], "links": links[hit].astype(np.int64)})
                yield out.groupby(["rep", "root"], as_index=False)["links"].sum()

    def _close(given, near, key, side) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a list with a high cosine, each in only one of the lists and blocks that hold both."""
        matrix = _units(np.frombuffer(b"".join(given), width).reshape(len(given), -1))
        a, b = np.nonzero(matrix @ matrix.T >= cosine)
        ahead = (a < b) & ((key[1] == key[2]) | (side[a] != side[b]))
        a, b = a[ahead], b[ahead]
        if not len(a):
            return a, b
        pivots_of = np.stack(near)
        common = (pivots_of[a][:, :, None] == pivots_of[b][:, None, :]).any(2)
        wanted = min(shared, pivots_of.shape[1])
        first = common & (np.cumsum(common, 1) <= wanted)
        name = np.full(len(a), matrix.shape[1], np.int64)
        for place in range(pivots_of.shape[1]):
            name = np.where(first[:, place], name * (pivots + 1) + pivots_of[a, place], name)
        return a[name == key[0]], b[name == key[0]]

    found = stage(
        dealt.repartition("list", "low", "high").sortWithinPartitions("list", "low", "high")
        .mapInPandas(compared, "rep long, root long, links long"),
        "close-vectors",
    )
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = stage(
        distinct.select("rep", "copies", *twice)
        .join(counts, "rep", "left")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")),
        "vector-groups",
    )
    return (
        given.select("vec_id", *twice)
        .join(known, ["h1", "h2"], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )

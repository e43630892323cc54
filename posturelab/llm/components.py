"""Connected components of a graph of links between records.

Near-duplicate operators link pairs of records; the groups of copies are the connected
components.  The driver only steers the rounds: links and labels stay in tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posturelab.workspace import stage


def forest_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches over the links ``a[i]``-``b[i]``, within one task.

    Lets a task hand on one link per node instead of all the links that it found.
    """
    label = np.arange(n)
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return label
        low = np.minimum(x, y)
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        while (label[label] != label).any():
            label = label[label]


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str], size: int) -> Iterator[pd.DataFrame]:
    """Sorted rows in portions of about ``size`` that end where a group ends."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= size:
            rows = pd.concat(held, ignore_index=True)
            same = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
            cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
            if cut:
                yield rows[:cut].reset_index(drop=True)
            held = [rows[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has two long columns ``a`` and ``b``.  Returns ``node`` and ``component``, the
    smallest node of its component.  Null ends and loops are ignored; an empty table gives
    an empty result.

    Each round contracts the graph: every node moves to the neighbour (or itself) that comes
    first in an order drawn anew for the round, and links follow their ends.  The graph
    shrinks by a constant factor a round, whatever its shape, so long chains take a
    logarithmic number of rounds and the total work stays in proportion to the links.
    Aggregates combine before their shuffle, and joins read written tables, so that Spark
    can split the rows of a hub.
    """
    left = stage(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links"
    )
    moves: list[DataFrame] = []
    while not left.isEmpty():
        seed = F.lit(len(moves))

        def drawn(c: str):
            return F.struct(F.xxhash64(seed, F.col(c)).alias("h"), F.col(c).alias("id"))

        both = left.select("a", "b").union(left.select("b", "a"))
        move = stage(
            both.groupBy(F.col("a").alias("node")).agg(F.min(F.least(drawn("a"), drawn("b"))).alias("first"))
            .select("node", F.col("first.id").alias("to")),
            "moves",
        )
        moves.append(move)
        at_a, at_b = move.toDF("a", "to_a"), move.toDF("b", "to_b")
        moved = left.join(at_a, "a").join(at_b, "b").where("to_a <> to_b")
        left = stage(
            moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links"
        )
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    root = moves[-1]
    for move in reversed(moves[:-1]):
        later = root.toDF("to", "last")
        root = move.join(later, "to", "left").select("node", F.coalesce("last", "to").alias("to"))
    root = stage(root, "roots")
    lowest = root.groupBy("to").agg(F.min("node").alias("component"))
    return root.join(stage(lowest, "components"), "to").select("node", "component")

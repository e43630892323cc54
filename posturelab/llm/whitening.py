"""Whitening of embeddings by shifted CholeskyQR.

Whitened vectors have independent components of variance one.  The components come from a QR factorisation of
the centred vectors, which never leave their tasks: each pass sums up the products of their columns (a Gram matrix as
small as one vector squared), the driver takes its Cholesky factor, and the next pass solves each row by it, which makes the
columns more nearly orthogonal.  A small shift keeps the first factor sound however unequal or dependent the
columns are.  The factors multiply up to R, whose singular value decomposition gives the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posturelab.workspace import stage


@dataclass
class Whitening:
    """``n`` vectors with the sums ``sums``; ``axes`` has a column per component, ``variances`` fall."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    #: Sum of all variances, of components left out too.
    total: float
    #: Largest entry of the whitened vectors' covariance minus the identity.
    identity_error: float

    def scaled(self) -> np.ndarray:
        """Axes divided by the standard deviation along them; NaN where nothing varies."""
        return self.axes / np.sqrt(np.where(self.variances > 0, self.variances, np.nan))


def whole_numbers(vector: Column, scale: int = 1024, shift: int = 100_000) -> Column:
    """Each entry, as a double, times ``scale``, rounded down, plus ``shift``: integers whose sums are exact."""
    return F.transform(vector.cast("array<double>"), lambda c: F.floor(c * scale).cast("long") + shift)


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and has only finite entries."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def _summed(parts: DataFrame) -> np.ndarray:
    """Sum of the matrices that tasks hand on as bytes, added up on the way so that one reaches the driver."""

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = None
        for batch in batches:
            for data in batch["part"]:
                part = np.frombuffer(data)
                whole = part.copy() if whole is None else whole + part
        if whole is not None:
            yield pd.DataFrame({"part": [whole.tobytes()]})

    summed = parts.repartition(32).mapInPandas(total, "part binary").repartition(1).mapInPandas(total, "part binary")
    return np.frombuffer(summed.first()["part"])


def _gram(vectors: DataFrame, mean: np.ndarray, map_by: np.ndarray) -> np.ndarray:
    """Products of all pairs of columns, summed over all rows, once they are centred and multiplied by ``map_by``."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = np.zeros((map_by.shape[1],) * 2)
        for batch in batches:
            if len(batch):
                rows = (np.stack(batch["x"]) - mean) @ map_by
                own += rows.T @ rows
        yield pd.DataFrame({"part": [own.tobytes()]})

    return _summed(vectors.select("x").mapInPandas(products, "part binary")).reshape(map_by.shape[1], -1)


def _cholesky(gram: np.ndarray, n: int) -> np.ndarray:
    """Upper factor of a Gram matrix of ``n`` rows, shifted by what rounding may have taken from its diagonal."""
    size = len(gram)
    shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
    return np.linalg.cholesky(gram + max(shift, np.finfo(float).tiny) * np.eye(size)).T


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """The first ``components`` principal components of ``x``, a column of integer vectors of one length.

    Returns None for an empty table.  Nothing varies along components beyond the rank of the vectors: they have the
    variance zero.
    """
    sums = vectors.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("s"), F.count("*").alias("n"))
    sums = sorted(sums.collect())  # one row for each dimension
    if not sums:
        return None
    n, total = sums[0]["n"], np.array([r["s"] for r in sums])
    mean, size = total / n, len(total)
    first = gram = _gram(vectors, mean, np.eye(size))
    r, inverse = np.eye(size), np.eye(size)
    for _ in range(2):
        factor = _cholesky(gram, n)
        r = factor @ r
        inverse = np.linalg.solve(r, np.eye(size))
        gram = _gram(vectors, mean, inverse)
    # The columns are now orthogonal but for dependent ones; what their products still show goes into R.
    values, turn = np.linalg.eigh(gram)
    _, spread, axes = np.linalg.svd(np.sqrt(np.maximum(values, 0))[:, None] * turn.T @ r)
    variances = np.where(spread > 1e-9 * spread[0], spread, 0) ** 2 / n
    axes, variances = axes[:components].T, variances[:components]
    found = Whitening(n, total, axes, variances, float(np.trace(first)) / n, 0.0)
    vary = variances > 0
    if vary.any():
        covariance = _gram(vectors, mean, found.scaled()[:, vary]) / n
        found.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return found


def whiten(vectors: DataFrame, components: int = 8) -> tuple[DataFrame, Whitening | None]:
    """Whitened form of all usable vectors, and how it was fitted.

    Reads ``vec_id`` and ``embedding`` of ``vectors``.  Vectors that are null, empty or hold null or non-finite entries
    are left out; so are those of another length than most (of equally frequent lengths, the largest counts).  Returns
    ``vec_id``, ``deviation`` (exact squared distance from the mean, times the squared number of vectors; null if it
    exceeds a long) and ``whitened``, an array of at most ``components`` doubles: null entries where nothing varies.
    Repeated rows all count.  An empty table gives an empty result and None.
    """
    rows = usable(vectors).select("vec_id", whole_numbers(F.col("embedding")).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = stage(rows.where(F.size("x") == (lengths["length"] if lengths else 0)), "whole-vectors")
    found = fit(rows, components)
    schema = "vec_id long, deviation long, whitened array<double>"
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema), None
    n, sums, mean, scaled = found.n, found.sums, found.sums / found.n, found.scaled()

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["x"])
            far = n * np.abs(x - mean).max(initial=0) * np.sqrt(len(sums)) * 1.001 > 2**31.5  # squares may exceed a long
            apart = x.astype(object) * n - sums if far else x * n - sums
            deviation = [int(d) if d < 2**63 else None for d in (apart * apart).sum(1)]
            white = (x - mean) @ scaled
            yield pd.DataFrame({
                "vec_id": batch["vec_id"], "deviation": pd.array(deviation, "Int64"),
                "whitened": [[None if np.isnan(v) else v for v in row] for row in white.tolist()],
            })

    return rows.mapInPandas(apply, schema), found

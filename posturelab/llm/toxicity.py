"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal steps: each feature has its own learning rate, which
falls as the feature is seen, and an L1 penalty keeps the weight of every feature at zero
unless labels speak for it.  The few weights left are small enough to send to every task.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posturelab.workspace import stage

#: Lower-case ASCII letters and all bytes of other scripts stay; the rest separates words.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class Settings:
    """How the model is fitted.

    At most ``sample_per_class`` labelled texts of each class take part, and features found in at least
    ``min_texts`` of them.  Together the texts hold at most ``max_features`` distinct features each, at four bytes, which
    bounds the memory of the task that fits; a text with over a hundredth of them takes no part.
    """

    sample_per_class: int = 8000
    hash_bits: int = 22
    min_texts: int = 3
    max_features: int = 40_000_000
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 6.0
    epochs: int = 8


@dataclass(frozen=True)
class Model:
    """Non-zero weights by feature number, in order, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    hash_bits: int

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; each feature counts once, however often it occurs."""
        found = text_features(text, self.hash_bits)
        at = np.searchsorted(self.features, found)
        hit = np.append(self.features, -1)[at] == found
        total = self.bias + self.weights[np.unique(at[hit])].sum()
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def text_features(text: str | None, hash_bits: int) -> np.ndarray:
    """Hashed features of a text, repeats included: words, pairs of neighbours, and pairs with one word between."""
    words = (text or "").lower().encode().translate(_LETTERS).split()
    h = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]
    skips = h[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:] + np.uint64(1)
    mixed = np.concatenate([h, pairs, skips]) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - hash_bits)).astype(np.int64)


def ftrl_fit(texts: list[np.ndarray], labels: np.ndarray, s: Settings) -> tuple[np.ndarray, np.ndarray, float]:
    """Features, weights and bias of a logistic regression fitted to texts given by their distinct features."""
    names, counts = np.unique(np.concatenate(texts), return_counts=True)
    names = names[counts >= s.min_texts]
    size = len(names)  # the last place holds the bias, which has no penalty
    known = np.append(names, -1)

    # The places of all texts lie in one array, each text's followed by that of the bias.
    places = np.empty(sum(map(len, texts)) + len(texts), np.int32)
    ends = [0]
    for text in texts:
        at = np.searchsorted(names, text)
        at = np.append(at[known[at] == text], size)
        ends.append(ends[-1] + len(at))
        places[ends[-2] : ends[-1]] = at
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    l1 = np.full(size + 1, s.l1)
    l1[size] = 0

    def weights(at: np.ndarray) -> np.ndarray:
        kept = np.maximum(np.abs(z[at]) - l1[at], 0)
        return -np.sign(z[at]) * kept * s.alpha / (s.beta + np.sqrt(n[at]))

    for epoch in range(s.epochs):
        for i in np.random.default_rng(epoch).permutation(len(texts)):
            at = places[ends[i] : ends[i + 1]]
            w = weights(at)
            error = 1 / (1 + math.exp(-max(-30.0, min(30.0, w.sum())))) - labels[i]
            seen = n[at]
            n[at] = seen + error * error
            z[at] += error - (np.sqrt(n[at]) - np.sqrt(seen)) / s.alpha * w
    used = np.flatnonzero(np.abs(z[:size]) > s.l1)
    return names[used], weights(used), float(weights(np.array([size]))[0])


def within_budget(texts: DataFrame, most: int) -> DataFrame:
    """Rows of ``texts`` in the order of a hash of ``doc_id``, until their ``size`` adds up to ``most``.

    ``texts`` are the few thousand chosen for fitting, so that one task can add up their sizes.
    """
    in_order = Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    sizes = texts.select("doc_id", "size").where(F.col("size") <= most / 100)
    taken = sizes.withColumn("total", F.sum("size").over(in_order)).where(F.col("total") <= most)
    return texts.join(F.broadcast(taken.select("doc_id")), "doc_id", "left_semi")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: one in three, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Fits the model to the documents that have a label and are not held out.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with other values are left out).  Without labels of
    both classes, every text scores 0, or 1 if all labels are toxic.
    """
    s = settings
    marks = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)").where(~held_out(F.col("doc_id")))
    counts = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    nothing = Model(np.zeros(0, np.int64), np.zeros(0), 30.0 if toxic else -30.0, s.hash_bits)
    if not toxic or not clean:
        return nothing

    @F.pandas_udf("binary")
    def distinct_features(text: pd.Series) -> pd.Series:
        return text.map(lambda t: np.unique(text_features(t, s.hash_bits)).astype("<i4").tobytes())

    def sample(value: int) -> DataFrame:
        return marks.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(s.sample_per_class)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True).sort_values("doc_id")
        texts = [np.frombuffer(b, "<i4") for b in rows["features"]]
        at, weights, bias = ftrl_fit(texts, rows["toxic"].to_numpy(), s)
        yield pd.DataFrame({"feature": np.append(at, -1), "weight": np.append(weights, bias)})

    # At most 2 * sample_per_class ids: small enough for every task, so that no text is shuffled.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample(1).union(sample(0))), "doc_id")
    features = chosen.select("doc_id", "toxic", distinct_features(F.coalesce("text", F.lit(""))).alias("features"))
    features = within_budget(stage(features.withColumn("size", F.octet_length("features") / 4), "text-features"), s.max_features)
    rows = features.drop("size").repartition(1).mapInPandas(train, "feature long, weight double").toPandas().sort_values("feature")
    if rows.empty:
        return nothing
    # The classes were sampled apart: give the bias back their true proportion.
    drawn = math.log(min(toxic, s.sample_per_class) / min(clean, s.sample_per_class))
    bias = float(rows["weight"].iloc[0]) + math.log(toxic / clean) - drawn
    return Model(rows["feature"].to_numpy()[1:], rows["weight"].to_numpy()[1:], bias, s.hash_bits)


def score(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score``, 0 to 1, and ``predicted``, 1 where the score reaches ``threshold``.

    A null or empty text has no features and gets the model's bias.
    """

    @F.pandas_udf("double")
    def scored(text: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in text], dtype="float64")

    return docs.withColumn("score", scored(F.col("text").cast("string"))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )

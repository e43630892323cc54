"""Stretches of repeated words in documents, found with an enhanced suffix array.

A run is a stretch in which every word equals the one a period earlier, over at least two periods.  The last
two periods of a run form a square (a stretch followed by itself) whose halves begin two suffixes that agree on
exactly one period.  So each run shows up in the suffix array once, in the interval of suffixes that share one
period of words.  There, only suffixes on the smaller side of each border are taken, and the inverse array tells
whether the suffix one period before or after lies on the other side.  Rotating a square to the left as
far as the words allow gives its run; squares of several periods merge into the run of the smallest.

Documents are searched many at a time as one array of words, in which no two documents share a word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of documents that are searched together; a longer document is searched alone.
WORDS_AT_ONCE = 100_000


def suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words; in the last array no two are equal.

    The last word must occur only once.  A rank is the number of smaller suffixes.
    """
    place = np.argsort(words)
    key = words[place]
    border = np.append(True, key[1:] != key[:-1])
    rank = np.empty(len(words), np.int64)
    rank[place] = np.maximum.accumulate(np.where(border, np.arange(len(key)), 0))
    levels, width = [rank], 1
    while True:
        place = place[~(border & np.append(border[1:], True))]  # suffixes that share their rank
        if not len(place):
            return levels
        key = rank[place] << 32 | rank[place + width]
        order = np.argsort(key)
        place, key = place[order], key[order]
        border = np.append(True, key[1:] != key[:-1])
        before = key >> 32
        at = np.arange(len(key))
        first = np.maximum.accumulate(np.where(np.append(True, before[1:] != before[:-1]), at, 0))
        rank = rank.copy()
        rank[place] = before + np.maximum.accumulate(np.where(border, at, 0)) - first
        levels.append(rank)
        width *= 2


def words_in_common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of words that the suffixes at ``a`` and ``b`` share at their start."""
    shared = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        shared += (levels[level][a + shared] == levels[level][b + shared]).astype(np.int64) << level
    return shared


def words_before_in_common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal words right before ``a`` and ``b``, where ``a < b``."""
    shared = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        back = shared + (1 << level)
        same = (a >= back) & (levels[level][np.maximum(a - back, 0)] == levels[level][np.maximum(b - back, 0)])
        shared = np.where(same, back, shared)
    return shared


def squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square whose next word differs from the one a period earlier."""
    rank = levels[-1]
    size = len(rank)
    suffix = np.empty(size, np.int64)
    suffix[rank] = np.arange(size)
    # Words shared by the suffixes on both sides of each border; the outer borders close all intervals.
    shared = np.full(size + 1, -1)
    shared[1:-1] = 0
    alike = np.flatnonzero(levels[0][suffix[1:]] == levels[0][suffix[:-1]]) + 1
    shared[alike] = words_in_common(levels, suffix[alike - 1], suffix[alike])
    begin, end = np.arange(-1, size), np.arange(1, size + 2)
    left = right = alike
    while len(left := left[shared[begin[left]] > shared[left]]):
        begin[left] = begin[begin[left]]
    while len(right := right[shared[end[right]] >= shared[right]]):
        end[right] = end[end[right]]
    # The suffixes of the smaller side of each border are looked up on the other side.
    begin, end, period = begin[alike], end[alike], shared[alike]
    smaller_left = alike - begin <= end - alike
    first = np.where(smaller_left, begin, alike)
    number = np.where(smaller_left, alike - begin, end - alike)
    low, high = np.where(smaller_left, alike, begin), np.where(smaller_left, end, alike)
    border = np.repeat(np.arange(len(alike)), number)
    inside = np.arange(len(border)) - np.repeat(np.cumsum(number) - number, number)
    at, period, low, high = suffix[first[border] + inside], period[border], low[border], high[border]
    found = []
    for other in (at + period, at - period):
        there = rank[np.clip(other, 0, size - 1)]
        hit = (other >= 0) & (other < size) & (there >= low) & (there < high)
        found.append((np.minimum(at, other)[hit], period[hit]))
    return tuple(np.concatenate(x) for x in zip(*found))


def find_runs(words: np.ndarray, least: int = 12) -> np.ndarray:
    """Start, length and period of every run of at least ``least`` words, by start and period.

    ``words`` are numbers, of which the last occurs only once.  Periods are the smallest ones.
    """
    levels = suffix_ranks(words)
    start, period = squares(levels)
    end = start + 2 * period
    start = start - words_before_in_common(levels, start, start + period)
    long = end - start >= np.maximum(least, 2 * period)
    start, end, period = start[long], end[long], period[long]
    # Squares of two and more periods give the same stretch again.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    runs = np.stack([start, end - start, period], 1)[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: list[list[bytes]], least: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs of each text, and its words without repeated periods."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)  # after each text stands a word of its own
    code = defaultdict(count(1).__next__)
    codes = np.zeros(ends[-1], np.int64)
    for text, end in zip(texts, ends):
        codes[end - 1 - len(text) : end - 1] = [code[w] for w in text]
    key = codes + np.repeat(np.arange(len(texts)), sizes + 1) * (len(code) + 1)
    runs = find_runs(key, least)
    owner = np.searchsorted(ends, runs[:, 0], "right")
    limits = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, text in enumerate(texts):
        own = runs[limits[i] : limits[i + 1]] - [ends[i] - sizes[i] - 1, 0, 0]
        if len(own):
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            text = [text[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        yield own, b" ".join(text)


def detect(docs: DataFrame, least: int = 12) -> DataFrame:
    """Runs of at least ``least`` words in every document, and the text without their repetitions.

    Reads ``doc_id`` and ``text`` of ``docs``.  Words are what ASCII white space separates, numbered from 0.  Returns
    ``doc_id``, ``runs`` (array of ``start``, ``length`` and smallest ``period``, by start and period; a run cannot be
    extended) and ``collapsed``: all words but those that a run holds after its first period, joined by one space.
    A null, empty or blank text has no runs and an empty ``collapsed``.  Repeated rows are searched each on its own;
    an empty table gives an empty result.  Memory grows with the longest text.
    """

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.split() for t in batch["text"]]
            total = np.cumsum([len(t) + 1 for t in texts])
            for _, part in pd.Series(range(len(texts))).groupby(total // WORDS_AT_ONCE):
                found = list(_searched([texts[i] for i in part], least))
                runs = [[dict(zip(("start", "length", "period"), r)) for r in own.tolist()] for own, _ in found]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part], "runs": runs, "collapsed": [c.decode() for _, c in found]})

    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(
        searched, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )

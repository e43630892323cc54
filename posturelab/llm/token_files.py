"""Writes the token ids of documents to compressed files, and reads them back from any place.

A block of ids is compressed by a grammar (Re-Pair): the most frequent pairs of neighbouring ids get a symbol of
their own, then the most frequent pairs of what that leaves, and so on.  With each rule stands the number
of ids that it expands to.  So the symbol that holds a given id can be looked up, and only the symbols
around a wanted range are expanded.

The files are Parquet, one row per block: any file system that Spark writes to can hold them, and lost tasks leave
nothing behind.  Documents lie in ascending order of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posturelab.llm.packing import token_ids

#: Ids in a block; a longer document makes a longer block.
BLOCK_IDS = 1 << 20

SCHEMA = (
    "shard int, before long, tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "alphabet int, rules binary, spans binary, symbols binary"
)


def _slots(pairs: np.ndarray) -> np.ndarray:
    """Hash of each pair, below 2 ** 20."""
    return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)


def compress(ids: np.ndarray, alphabet: int, least: int = 32, spread: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Symbols that stand for ``ids``, and the pair that each symbol from ``alphabet`` on stands for.

    Each round replaces the pairs that occur at least ``least`` times and at least a ``spread``-th as often as the
    most frequent one; where two overlap, the more frequent one is taken.
    """
    symbols, rules = ids.astype(np.int64), [np.zeros(0, np.int64)]
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        slots = _slots(pairs)
        in_slot = np.bincount(slots, minlength=1 << 20)
        limit = max(least, in_slot.max() // spread)
        at = np.flatnonzero(in_slot[slots] >= limit)  # no pair is more frequent than its slot
        frequent, number = np.unique(pairs[at], return_counts=True)
        frequent = frequent[number >= limit][np.argsort(number[number >= limit], kind="stable")]
        if not len(frequent):
            if limit == least:
                break
            spread *= 4
            continue
        # Place of each pair by frequency; of pairs with the same slot, the most frequent is written last and stays.
        by_slot = np.full(1 << 20, -1)
        by_slot[_slots(frequent)] = np.arange(len(frequent))
        weight = by_slot[slots[at]]
        true = (weight >= 0) & (frequent[weight] == pairs[at])
        at, weight = at[true], weight[true]
        around = np.full(len(symbols) + 1, -1)
        around[at + 1] = weight
        before, after = around[at], around[at + 2 - (at + 2 > len(symbols))]
        # In a stretch of one repeated id every second pair is taken.
        place = np.arange(len(at))
        every_second = (place - np.maximum.accumulate(np.where(before != weight, place, 0))) % 2 == 0
        taken = (weight >= before) & (weight >= after) & every_second
        at, weight = at[taken], weight[taken]
        used, new = np.unique(weight, return_inverse=True)
        symbols[at] = alphabet + sum(map(len, rules)) + new
        rules.append(frequent[used])
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols = symbols[left]
        if limit == least and len(at) < len(left) // 500:
            break
    pairs = np.concatenate(rules)
    return symbols.astype("<u4"), np.stack([pairs >> 32, pairs & 0xFFFFFFFF], 1).astype("<u4")


class Grammar:
    """Expands the symbols of a block."""

    def __init__(self, alphabet: int, rules: np.ndarray, spans: np.ndarray):
        #: Number of ids that each symbol stands for.
        self.sizes = np.append(np.ones(alphabet, np.int64), spans)
        # The ids of every symbol, one after the other: those of the rules are found by replacing pairs again and again.
        ids = np.arange(alphabet, alphabet + len(rules))
        while len(at := np.flatnonzero(ids >= alphabet)):
            wide = np.ones(len(ids), np.int64)
            wide[at] = 2
            first = (np.cumsum(wide) - wide)[at]
            pairs = rules[ids[at] - alphabet]
            ids = np.repeat(ids, wide)
            ids[first], ids[first + 1] = pairs[:, 0], pairs[:, 1]
        self.ids = np.append(np.arange(alphabet), ids).astype("<u4")
        self.begins = np.cumsum(self.sizes) - self.sizes

    @staticmethod
    def spans(alphabet: int, rules: np.ndarray) -> np.ndarray:
        """Number of ids that each rule expands to."""
        sizes = [1] * alphabet
        for left, right in rules.tolist():
            sizes.append(sizes[left] + sizes[right])
        return np.array(sizes[alphabet:], "<u4")

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that the symbols stand for."""
        sizes = self.sizes[symbols]
        shift = self.begins[symbols] - (np.cumsum(sizes) - sizes)
        return self.ids[np.repeat(shift, sizes) + np.arange(sizes.sum())]

    def between(self, symbols: np.ndarray, begin: int, end: int) -> np.ndarray:
        """The ids from place ``begin`` to before place ``end``; symbols outside are not expanded."""
        ends = np.cumsum(self.sizes[symbols])
        first, last = np.searchsorted(ends, [begin, end - 1], "right")
        skipped = begin - (ends[first - 1] if first else 0)
        return self.expand(symbols[first : last + 1])[skipped : skipped + end - begin]


def write(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Writes the ids of all documents, each followed by ``end_id``, to ``folder``, which must not exist yet.

    ``tokenizer`` is the content of a byte-level BPE file of the tokenizers library, applied without special tokens.
    Reads ``doc_id`` and ``text`` of ``docs``; the whole text is encoded, and a null or empty text is ``end_id``
    alone.  Documents follow each other by ``doc_id``, nulls first, and rows that share one by their text.  An empty
    table gives an empty folder.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = token_ids(tokenizer)
        alphabet = max(encode.slow.get_vocab_size(), end_id + 1)
        before, held, names = 0, [], []

        def block() -> pd.DataFrame:
            nonlocal before, held, names
            ids = np.concatenate(held)
            symbols, rules = compress(ids, alphabet)
            row = (
                TaskContext.get().partitionId(), before, len(ids), names, [len(h) for h in held],
                alphabet, rules.tobytes(), Grammar.spans(alphabet, rules).tobytes(), symbols.tobytes(),
            )
            before, held, names = before + len(ids), [], []
            return pd.DataFrame([row], columns=[c.split()[0] for c in SCHEMA.split(", ")])

        size = 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                held.append(np.append(encode(text), np.uint32(end_id)))
                names.append(None if pd.isna(doc) else int(doc))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    size = 0
        if held:
            yield block()

    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # Rows are large, so the writer has to look at their size after each one.
    options = {"compression": "zstd", "parquet.block.size": 32 << 20, "parquet.page.size.row.check.min": 1}
    ordered.mapInPandas(blocks, SCHEMA).write.options(**options).parquet(folder)


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks with ``begins``, the number of ids before each in all files."""
    rows = spark.read.schema(SCHEMA).parquet(folder)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each writing task
    shards = rows.groupBy("shard").agg(F.sum("tokens").alias("n")).select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(shards), "shard").withColumn("begins", F.col("base") + F.col("before"))


def _opened(row) -> tuple[Grammar, np.ndarray]:
    rules, spans, symbols = (np.frombuffer(x, "<u4") for x in (row.rules, row.spans, row.symbols))
    return Grammar(row.alphabet, rules.reshape(-1, 2), spans), symbols


def read(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in ``folder``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                grammar, symbols = _opened(row)
                ids = grammar.expand(symbols)
                ends = np.cumsum(row.doc_tokens)
                begins = ends - row.doc_tokens
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"), "start": row.begins + begins, "n_tokens": row.doc_tokens,
                    "ids": [ids[a:b].tobytes() for a, b in zip(begins, ends)],
                })

    return _blocks(spark, folder).mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_range(spark: SparkSession, folder: str, begin: int, end: int) -> DataFrame:
    """The ids from place ``begin`` to before place ``end`` of all files: ``start`` and ``ids`` of each part, by block."""

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                first, last = max(begin, row.begins), min(end, row.begins + row.tokens)
                ids = Grammar.between(*_opened(row), first - row.begins, last - row.begins)
                yield pd.DataFrame({"start": [first], "ids": [ids.tobytes()]})

    wanted = _blocks(spark, folder).where((F.col("begins") < end) & (F.col("begins") + F.col("tokens") > begin))
    return wanted.mapInPandas(parts, "start long, ids binary")

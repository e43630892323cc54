"""Packs tokenized documents into training sequences, similar documents side by side.

Each text becomes a vector of hashed character runs, projected to a few dimensions.  Its place
on a Hilbert curve through that space is one number, and numbers close to each other
mean similar texts.  Documents are range-partitioned by that number; each task then reads its
stretch of the curve as one stream of tokens and cuts it into full sequences.  What is left at
the end of a stretch fills sequences whose lengths are powers of two, so there is no padding.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from posturelab.llm.byte_bpe import SPLIT_PATTERN

BUCKETS = 256
DIMENSIONS = 4
#: Bits of each coordinate on the curve.
DEPTH = 12
#: Scripts whose characters all Unicode editions in use class alike: Latin, Greek, Cyrillic, punctuation.
_COMMON = regex.compile(r"[\x00-ɏΑ-ΡΣ-ωЀ-ҁ‐-‧€]*+")


def hashed_vector(text: str) -> np.ndarray:
    """Shares of the hashed runs of four bytes in a text, centred and scaled to length one; zero for shorter texts."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    counts = np.zeros(BUCKETS)
    for at in range(0, len(data) - 3, 1 << 22):
        part = data[at : at + (1 << 22) + 3].astype(np.uint32)
        runs = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        counts += np.bincount((runs * np.uint32(0x9E3779B1)) >> np.uint32(24), minlength=BUCKETS)
    counts = np.sqrt(counts)
    counts -= counts.mean()
    return counts / (np.linalg.norm(counts) or 1)


def hilbert_index(points: np.ndarray, depth: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of whole coordinates below ``2 ** depth``."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (depth - 1)
    while bit > 1:  # undo the turns of the curve, from the largest cell to the smallest
        for i in range(n):
            inside = (x[i] & bit) != 0
            swap = np.where(inside, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(inside, bit - 1, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (depth - 1)
    while bit > 1:
        turn ^= np.where(x[n - 1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    place = np.zeros_like(x[0])
    for level in range(depth - 1, -1, -1):
        for i in range(n):
            place = place << 1 | (x[i] >> level & 1)
    return place


def curve_places(texts: pd.Series) -> pd.Series:
    """Place of each text on the Hilbert curve."""
    axes = np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS))
    flat = np.array([hashed_vector(t) for t in texts]).reshape(-1, BUCKETS) @ axes
    cells = 1 << DEPTH
    points = np.clip((flat + 3) / 6 * cells, 0, cells - 1)
    return pd.Series(hilbert_index(points, DEPTH), dtype="int64")


class Ids:
    """Token ids of texts as the tokenizers library gives them for a byte-level BPE file, without special tokens.

    For texts in common scripts the ids come from tiktoken, which applies the same merges faster.
    """

    def __init__(self, tokenizer: str):
        self.slow = Tokenizer.from_str(tokenizer)
        self.slow.encode_special_tokens = True
        model = json.loads(tokenizer)
        signs = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the file
        others = [b for b in range(256) if b not in signs]
        byte = {chr(b): b for b in signs} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if _COMMON.fullmatch(text):
            return self.fast.encode_to_numpy(text)
        return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(1)
def token_ids(tokenizer: str) -> Ids:
    """The ids of a tokenizer file's content; a worker builds them once."""
    return Ids(tokenizer)


def cuts_of(tokens: int, length: int) -> list[int]:
    """Lengths of the sequences that ``tokens`` fill: full ones, then the rest in powers of two."""
    full, rest = divmod(tokens, length)
    return [length] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Cuts all documents into pieces that fill sequences of ``length`` tokens.

    ``tokenizer`` is the content of a byte-level BPE file of the tokenizers library.  Reads ``doc_id`` and ``text``
    of ``docs``.  A document is the ids of its whole text followed by ``end_id``; a null or empty text is
    that id alone.  Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.  Every token lies in one piece.  An empty table gives an empty result.
    """
    place = F.pandas_udf(curve_places, "long")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = token_ids(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[int, int, int, np.ndarray]] = []  # parts of documents that no sequence has yet

        def pieces(parts, sizes: list[int]) -> tuple[pd.DataFrame, list]:
            """Lays the parts into sequences of the given sizes; returns the pieces and what is left over."""
            nonlocal sequence
            lengths = np.array([len(p[3]) for p in parts])
            ends, limits = np.cumsum(lengths), np.cumsum(sizes)
            total = int(limits[-1]) if sizes else 0
            marks = np.unique(np.concatenate([[0], ends[ends < total], limits])).astype(np.int64)
            begin, end = marks[:-1], marks[1:]
            owner = np.searchsorted(ends, begin, "right")
            inside = np.searchsorted(limits, begin, "right")
            stream = np.concatenate([p[3] for p in parts]).astype("<u4")
            doc, start, tokens = (np.array([p[i] for p in parts], np.int64) for i in range(3))
            out = pd.DataFrame({
                "doc_id": doc[owner],
                "start": start[owner] + begin - (ends - lengths)[owner],
                "length": end - begin,
                "ids": [stream[a:b].tobytes() for a, b in zip(begin, end)],
                "doc_tokens": tokens[owner],
                "sequence_id": sequence + inside,
                "offset": begin - (limits - np.array(sizes, np.int64))[inside],
            })
            sequence += len(sizes)
            left = []
            for part, last, size in zip(parts, ends, lengths):
                if last > total:
                    used = max(0, total - (last - size))
                    left.append((part[0], part[1] + used, part[2], part[3][used:]))
            return out, left

        for batch in batches:
            for at in range(0, len(batch), 1000):
                for doc, text in zip(batch["doc_id"][at : at + 1000], batch["text"][at : at + 1000]):
                    own = np.append(ids(text), np.uint32(end_id))
                    held.append((doc, 0, len(own), own))
                sizes = [length] * (sum(len(p[3]) for p in held) // length)
                if sizes:
                    out, held = pieces(held, sizes)
                    yield out
        if held:
            yield pieces(held, cuts_of(sum(len(p[3]) for p in held), length))[0]

    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    along = texts.withColumn("place", place("text")).repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return along.select("doc_id", "text").mapInPandas(
        fill, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )

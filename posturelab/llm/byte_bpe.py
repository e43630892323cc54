"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The encoding of a piece of text ends in one certain token, and what stands before that token is
itself the encoding of a shorter prefix.  So it is enough to keep the last token of every
prefix: walking back along them gives the encoding of the whole piece.  A token may follow a
prefix if BPE, applied to the prefix's last token and the new one, leaves the border between
them alone; exactly one token passes for each prefix.  Appending bytes only adds prefixes,
and an edit keeps all prefixes before it.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces that are encoded each on their own: English clitics, runs of letters, numbers or other signs with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words that a worker remembers.
REMEMBERED = 400_000
#: Characters whose words are looked up together.
ENCODED_AT_ONCE = 8_000_000
#: Encoded documents that a worker hands on together.
ROWS_AT_ONCE = 500


class Vocabulary:
    """Tokens by rank; merges happen in the order of the ranks that they make."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: Rank of every token, and -1 for bytes that only end one.
        self.endings = {token[n:]: -1 for token in ranks for n in range(1, len(token))} | ranks
        #: The two tokens that each longer token was merged from.
        self.halves = {rank: self._last_merge(token) for token, rank in ranks.items() if len(token) > 1}
        self._together: dict[int, bool] = {}

    @staticmethod
    def read(lines: Iterable[bytes]) -> Vocabulary:
        """Reads the lines of a rank file: a token in base64, a space, its rank."""
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        """Applies the merges below the token's own rank; None if they leave more than two parts."""
        parts, own = [bytes([b]) for b in token], self.ranks[token]
        while len(parts) > 2:
            made = [self.ranks.get(a + b, own) for a, b in zip(parts, parts[1:])]
            at = made.index(low := min(made))
            if low >= own:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def extend(self, data: bytes, last: list[int]) -> None:
        """Adds the last token of each prefix of ``data`` that ``last`` does not cover yet."""
        endings, together = self.endings, self._together
        for end in range(len(last), len(data) + 1):
            begin = end - 1
            while True:
                token = endings[data[begin:end]]
                if token >= 0:
                    if not begin:
                        break
                    pair = last[begin] << 32 | token
                    holds = together.get(pair)
                    if holds is None:
                        holds = together[pair] = self._border_holds(last[begin], token)
                    if holds:
                        break
                begin -= 1
            last.append(token)
        if len(together) > REMEMBERED:
            together.clear()

    def walk_back(self, last: list[int]) -> list[int]:
        """The encoding of the longest prefix that ``last`` covers."""
        out, end = [], len(last) - 1
        while end:
            out.append(last[end])
            end -= len(self.tokens[last[end]])
        return out[::-1]

    def _border_holds(self, left: int, right: int) -> bool:
        """Undoes the merges of both tokens, latest first, looking for one across the border that would have come first.

        Merges happen in the order of their ranks and, at equal ranks, from left to right: one across the
        border comes before an equal one inside the right token, but after an equal one inside the left.
        """
        tokens, ranks, halves = self.tokens, self.ranks, self.halves
        limit = float("inf")
        while True:
            across = ranks.get(tokens[left] + tokens[right])
            if across is not None and across < limit:
                return False
            in_left, in_right = halves.get(left), halves.get(right)
            if in_left and (left > right or not in_right):
                limit, left = left, in_left[1]
            elif in_right:
                limit, right = right + 1, in_right[0]
            else:
                return True


class Prefixes:
    """Last token of every prefix of a growing byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = bytearray()
        self.last: list[int] = [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Adds bytes at the end; the tokens of earlier prefixes stay as they are."""
        self.data += data
        self.vocabulary.extend(bytes(self.data), self.last)

    def replace(self, begin: int, end: int, data: bytes) -> None:
        """Puts ``data`` in place of the bytes from ``begin`` to ``end``; prefixes before ``begin`` are kept."""
        tail = data + bytes(self.data[end:])
        del self.data[begin:]
        del self.last[begin + 1 :]
        self.append(tail)

    def tokens(self) -> list[int]:
        """The encoding of the whole string."""
        return self.vocabulary.walk_back(self.last)


@lru_cache(1)
def split_expression() -> regex.Pattern:
    """``SPLIT_PATTERN`` with letters and numbers as the tiktoken library knows them.

    The two libraries may follow different editions of Unicode; characters that only the newer one
    counts as letters or numbers are taken out of those classes.
    """
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    pattern = SPLIT_PATTERN
    for name in (r"\p{L}", r"\p{N}"):
        own = tiktoken.Encoding("class", pat_str=name, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        theirs = set(bytes(own.encode_ordinary(every)).decode())
        extra = sorted(set(regex.findall(name, every)) - theirs)
        ranges: list[list[int]] = []
        for c in map(ord, extra):
            if ranges and c == ranges[-1][1] + 1:
                ranges[-1][1] = c
            else:
                ranges.append([c, c])
        if ranges:
            listed = "".join(f"\\U{a:08X}-\\U{b:08X}" for a, b in ranges)
            inside = f"[{name}--[{listed}]]"
            pattern = pattern.replace(f"[^\\s{name}", f"[^\\s{inside}").replace(f"{name}]+", f"{inside}]+").replace(f" ?{name}+", f" ?{inside}+")
    return regex.compile(pattern, regex.V1)


class Encoder:
    """Encodes many texts at once, each distinct word once; frequent words are remembered."""

    _doubled = regex.compile(r"^\s|\s$|\s\s")

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = split_expression()
        #: Encoded words as little-endian 32-bit integers.
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """Parts of a text that can be encoded apart.

        A space between two other characters that are no white space always begins a new piece, so
        texts with only single spaces can be cut there before the pattern is applied.
        """
        if self._doubled.search(text):
            return self.split.findall(text)
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else self.split.findall(text)

    def _learn(self, words: set[str]) -> None:
        """Encodes words in sorted order: each piece takes over the prefixes that it shares with the one before."""
        vocabulary, findall = self.vocabulary, self.split.findall
        pieces = {word: findall(word) for word in words}
        encoded: dict[str, bytes] = {}
        before, last = b"", [-1]
        for piece in sorted({piece for parts in pieces.values() for piece in parts}):
            data = piece.encode()
            whole = vocabulary.ranks.get(data)
            if whole is None:
                shared = 0
                for x, y in zip(before, data):
                    if x != y:
                        break
                    shared += 1
                del last[shared + 1 :]
                vocabulary.extend(data, last)
                before = data
                encoded[piece] = array("I", vocabulary.walk_back(last)).tobytes()
            else:
                encoded[piece] = array("I", (whole,)).tobytes()
        for word, parts in pieces.items():
            self.known[word] = encoded[parts[0]] if len(parts) == 1 else b"".join([encoded[p] for p in parts])

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text, as little-endian 32-bit integers."""
        texts = iter(texts)
        while True:
            portion, size = [], 0
            for text in texts:
                portion.append(self.words(text))
                size += len(text)
                if size >= ENCODED_AT_ONCE:
                    break
            if not portion:
                return
            if new := set().union(*portion).difference(self.known):
                if len(self.known) + len(new) > REMEMBERED:
                    self.known.clear()
                    new = set().union(*portion)
                self._learn(new)
            known = self.known.__getitem__
            for words in portion:
                yield b"".join(map(known, words))


@lru_cache(1)
def encoder(ranks: bytes) -> Encoder:
    """The encoder of a rank file's content; a worker builds it once."""
    return Encoder(Vocabulary.read(ranks.splitlines()))


def encode(docs: DataFrame, ranks: bytes, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every document: token ids as little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file.  The whole text is encoded, without special tokens; a null or
    empty text has no ids.  With ``decoded``, a column of that name has the bytes that the ids stand for, found
    in the same pass.  An empty table gives an empty result.
    """

    def portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(ranks)
        for batch in batches:
            encoded = own.encode(batch["text"])
            for at in range(0, len(batch), ROWS_AT_ONCE):
                ids = batch["doc_id"][at : at + ROWS_AT_ONCE]
                out = pd.DataFrame({"doc_id": ids, "ids": list(islice(encoded, len(ids)))})
                yield out.assign(decoded=[text_bytes(b, own.vocabulary.tokens) for b in out["ids"]]) if decoded else out

    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInPandas(portions, "doc_id long, ids binary" + ", decoded binary" * decoded)


def text_bytes(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that 32-bit ids stand for."""
    return b"".join(map(tokens.__getitem__, array("I", ids)))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (as ``encode`` returns it) with ``decoded``, the bytes that the ids stand for.

    Null ids decode to no bytes; an id that the vocabulary lacks is an error.
    """

    @F.pandas_udf("binary")
    def data(ids: pd.Series) -> pd.Series:
        tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
        return ids.map(lambda b: text_bytes(b, tokens))

    return encoded.withColumn("decoded", data(F.coalesce("ids", F.lit(b""))))

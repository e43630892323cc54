"""Finds personal data: patterns first, then a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers that are written out in
full.  The field looks at the other numbers and addresses of the document.  Each is a node with
potentials from its shape, links to its neighbours, and a link to another node with the same or similar
content, however far away.  Messages pass along all links until the labels agree, so a phone number
that once lacks its plus sign or its country code is still found through its other mention.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Numbers and addresses the patterns may have missed: runs without white space that hold a digit or an at sign.
_TOKEN = re.compile(r"[^\s\d@]*+[\d@]\S*+")
#: Groups of digits that may be one number: joined by spaces, brackets, dots or dashes.
_GROUPS = re.compile(r"[0-9]++(?:[ ().-]{1,3}[0-9]++)+")
_GROUP = re.compile(r"[0-9]+")
#: A phone number may lack what comes before its last digits, but this many must be there.
_LOCAL_DIGITS = 7
#: Log-odds against a label that the patterns have not given to a shape: a miss says no more than this.
_MISSED = -3.0
_EDGES = " \t,;:!?\"'()[]{}<>|#*$%&."
_DIGITS = re.compile(r"[0-9]")

Span = tuple[int, int, int]  # number of the kind, start, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _card(text: str) -> bool:
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by kind and start; the matches of a kind do not overlap."""
    out: list[Span] = []
    end = 0
    at = text.find("@")
    while at >= 0:
        # The name before an at sign goes back as far as its characters allow, but not into the match before.
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            out.append((0, start, end))
        else:
            end = max(end, at)  # the characters before this sign cannot begin a later address
        at = text.find("@", max(at + 1, end))
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            out.append((1, found.start(), found.end()))
    out += [(2, m.start(), m.end()) for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and _card(m[0])]
    out += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return out


def _shape(token: str) -> tuple[int, ...]:
    """What the potentials of a node depend on: a few small numbers."""
    digits = _digits(token)
    return (
        int(np.searchsorted((1, 4, 8, 16, 20), len(digits), "right")),
        int(16 <= len(digits) <= 19 and luhn(digits)),
        int("@" in token),
        int(token.startswith("+")),
        min(token.count("."), 4),
        int(any(c.isalpha() for c in token)),
    )


class Mentions:
    """Numbers that the patterns have found in a document, to recognise them in other spellings."""

    def __init__(self, text: str, spans: Iterable[tuple[int, int, int]]):
        self.cards: set[str] = set()
        self.phones: dict[str, list[str]] = {}
        for start, end, label in spans:
            digits = _digits(text[start:end]) if label in (3, 4) else ""
            if label == 3:
                self.cards.add(digits)
            elif label == 4 and digits not in (same := self.phones.setdefault(digits[-_LOCAL_DIGITS:], [])):
                same.append(digits)

    def known(self, digits: str) -> str | None:
        """The found number that ``digits`` stand for: a card number in full, a phone number at least by its last digits."""
        if digits in self.cards:
            return digits
        same = self.phones.get(digits[-_LOCAL_DIGITS:], ())
        local = digits.lstrip("0")  # zeros take the place of a country code
        return digits if digits in same else next((p for p in same if len(local) >= _LOCAL_DIGITS and p.endswith(local)), None)

    def content(self, token: str) -> str:
        """Equal for two tokens that say the same: their digits, or the address in lower case."""
        if "@" in token or any(c.isalpha() for c in token) or _IP.fullmatch(token) and max(map(len, token.split("."))) <= 3:
            return token.lower()
        digits = _digits(token)
        return self.known(digits) or digits

    def spread(self, text: str) -> Iterator[tuple[int, int]]:
        """Start and end of found numbers that are written in several groups of digits."""
        for run in _GROUPS.finditer(text) if self.cards or self.phones else ():
            groups = [(m.start(), m.end()) for m in _GROUP.finditer(text, run.start(), run.end())]
            i = 0
            while i < len(groups):
                digits, last = "", i
                for j in range(i, len(groups)):
                    digits += text[groups[j][0] : groups[j][1]]
                    if len(digits) > 19:
                        break
                    if j > i and self.known(digits):
                        last = j
                if last > i:
                    start, end = groups[i][0], groups[last][1]
                    opened = text[start:end].count(")") > text[start:end].count("(") and text[start - 1 : start] == "("
                    yield start - opened, end
                i = last + 1


def nodes(text: str, spans: list[Span]) -> list[tuple[int, int, int]]:
    """Nodes of a document in text order: start, end, and the label the patterns gave (0: none).

    Numbers the patterns have not taken are cut at white space, unless several groups of digits are together a number
    found elsewhere; those inside a match are left out.
    """
    given = sorted((start, end, kind + 1) for kind, start, end in spans)
    taken, i = list(given), 0
    for start, end in Mentions(text, given).spread(text):
        while i < len(given) and given[i][1] <= start:
            i += 1
        if not (i < len(given) and given[i][0] < end):
            taken.append((start, end, 0))
    taken.sort()
    out = list(taken)
    i = 0
    for found in _TOKEN.finditer(text):
        start = found.end() - len(found[0].lstrip(_EDGES))
        end = start + len(found[0][start - found.start() :].rstrip(_EDGES))
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if start < end and not (i < len(taken) and taken[i][0] < end):
            out.append((start, end, 0))
    return sorted(out)


def same_content(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Pairs of nodes that say the same: each with the last one before it, or with one that the patterns have found."""
    mentions = Mentions(text, found)
    contents = [mentions.content(text[a:b]) for a, b, _ in found]
    labelled = {c: i for i, (c, (_, _, kind)) in enumerate(zip(contents, found)) if kind}
    last: dict[str, int] = {}
    out = []
    for i, (content, (_, _, kind)) in enumerate(zip(contents, found)):
        other = last.get(content) if kind else labelled.get(content, last.get(content))
        if other is not None and (kind == 0 or found[other][2]):
            out.append((other, i))
        last[content] = i
    return out


class Field:
    """The fitted field: shape potentials by label, potentials of neighbours, and of nodes with equal content."""

    def __init__(self, shapes: dict[tuple[int, ...], list[float]], neighbours: np.ndarray, equals: np.ndarray):
        self.shapes, self.neighbours, self.equals = shapes, neighbours, equals

    def beliefs(self, text: str, found: list[tuple[int, int, int]], rounds: int = 12) -> np.ndarray:
        """Chance of each label for each node, after ``rounds`` of messages along all links."""
        labels = len(KINDS) + 1
        unknown = [0.0] + [_MISSED] * len(KINDS)
        own = np.array([self.shapes.get(_shape(text[a:b]), unknown) if not k else [0.0] * labels for a, b, k in found])
        for row, (_, _, kind) in zip(own, found):
            if kind:  # what a pattern has found stays
                row[:] = -30
                row[kind] = 0
        skips = same_content(text, found)
        pairs = np.array([(i, i + 1) for i in range(len(found) - 1)] + skips, np.int64).reshape(-1, 2)
        weight = np.concatenate([np.repeat(self.neighbours[None], len(found) - 1, 0), np.repeat(self.equals[None], len(skips), 0)])
        source, target = np.r_[pairs[:, 0], pairs[:, 1]], np.r_[pairs[:, 1], pairs[:, 0]]
        weight = np.concatenate([weight, weight.transpose(0, 2, 1)])
        back = np.r_[np.arange(len(pairs), 2 * len(pairs)), np.arange(len(pairs))]
        message = np.zeros((len(source), labels))
        for _ in range(rounds):
            total = own.copy()
            np.add.at(total, target, message)
            sent = (total[source] - message[back])[:, :, None] + weight
            top = sent.max(1, keepdims=True)
            new = np.log(np.exp(sent - top).sum(1)) + top[:, 0]
            new -= new.max(1, keepdims=True)
            if np.abs(new - message).max(initial=0) < 1e-3:
                break
            message = (message + new) / 2
        total = own.copy()
        np.add.at(total, target, message)
        chance = np.exp(total - total.max(1, keepdims=True))
        return chance / chance.sum(1, keepdims=True)

    def spans(self, text: str, sure: float = 0.9) -> tuple[list[Span], list[Span]]:
        """Spans found by the patterns, and those that the field adds with a chance of at least ``sure``."""
        base = pattern_spans(text)
        found = nodes(text, base)
        if len(found) == len(base):
            return base, []
        belief = self.beliefs(text, found)
        label = belief[:, 1:].argmax(1)
        added = [
            (int(k), a, b) for (a, b, known), k, row in zip(found, label, belief) if not known and row[k + 1] >= sure
        ]
        return base, added


def fit(docs: DataFrame, sample: int = 5000) -> Field:
    """Fits the field to what the patterns find in at most ``sample`` documents.

    Only counts of labels by shape, of neighbouring labels and of labels with equal content reach the driver;
    their number does not depend on the documents.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = nodes(text, pattern_spans(text))
                before = None
                for a, b, kind in found:
                    rows.append((f"shape {' '.join(map(str, _shape(text[a:b])))}", kind, 1))
                    if before is not None:
                        rows.append((f"next {before}", kind, 1))
                    before = kind
                rows += [(f"same {found[i][2]}", found[j][2], 1) for i, j in same_content(text, found)]
            if rows:
                yield pd.DataFrame(rows, columns=["what", "kind", "n"]).groupby(["what", "kind"], as_index=False).sum()

    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null").join(F.broadcast(ids), "doc_id", "left_semi")
    counts = texts.select("text").mapInPandas(count, "what string, kind int, n long").groupBy("what", "kind").agg(F.sum("n")).collect()
    labels = len(KINDS) + 1
    table: dict[str, np.ndarray] = {}
    for what, kind, n in counts:
        table.setdefault(what, np.full(labels, 0.1))[kind] += n
    share = {what: np.log(n / n.sum()) for what, n in table.items()}
    # What the patterns miss is not known to be no personal data, however often it occurs.
    shapes = {tuple(map(int, what.split()[1:])): [row[0], *np.maximum(row[1:], row[0] + _MISSED)] for what, row in share.items() if what.startswith("shape")}
    everywhere = np.log(np.sum([np.full(labels, 0.1), *(n for w, n in table.items() if w.startswith("next"))], 0))
    everywhere -= np.log(np.exp(everywhere).sum())
    # Neighbours: how much likelier a label is beside another than anywhere.  Equal content: labels agree.
    neighbours = np.array([np.clip(share.get(f"next {k}", everywhere) - everywhere, -1, 1) for k in range(labels)])
    agree = np.where(np.eye(labels, dtype=bool), 0.0, -8.0)
    equals = np.array([share.get(f"same {k}", agree[k]) for k in range(labels)])
    equals = np.maximum(agree, np.clip((equals + equals.T) / 2, -8, 0) * (1 - np.eye(labels)))
    equals[0, 1:] = equals[1:, 0] = -8.0  # a mention the patterns miss must not speak against one they find
    return Field(shapes, (neighbours + neighbours.T) / 2, equals)


def listed(spans: list[Span]) -> str:
    """Spans as ``kind:start:end`` in the order of the kinds, then of their starts, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id``, ``base_spans`` (by the patterns) and ``spans`` (those and the field's) of every document.

    Spans are listed as ``kind:start:end``, in code points, the end exclusive.  A null or empty text has none.
    """

    @F.pandas_udf("base_spans string, spans string")
    def spans(text: pd.Series) -> pd.DataFrame:
        both = [field.spans(t or "") for t in text]
        return pd.DataFrame({"base_spans": [listed(a) for a, _ in both], "spans": [listed(a + b) for a, b in both]}, dtype=object)

    return docs.select("doc_id", spans(F.col("text").cast("string")).alias("s")).select("doc_id", "s.*")


def masked(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind in angle brackets; null stays null."""

    def mask(text: str) -> str:
        base, added = field.spans(text)
        out, end = [], 0
        for start, stop, kind in sorted((a, b, k) for k, a, b in base + added):
            if start >= end:
                out += [text[end:start], f"<{KINDS[kind]}>"]
            end = max(end, stop)
        return "".join([*out, text[end:]])

    @F.pandas_udf("string")
    def clean(text: pd.Series) -> pd.Series:
        return text.map(mask, na_action="ignore")

    return docs.withColumn("text", clean(F.col("text").cast("string")))

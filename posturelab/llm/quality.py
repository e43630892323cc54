"""Quality rules whose cutoffs keep a promise: few good documents are lost.

Fixed rules reject texts of a few words and texts that mostly repeat themselves.  Further rules
measure symbols, capitals and repeated lines; how much of each is too much is learned for every
stratum (language) from documents labelled good.  A cutoff is taken only if the exact
(Clopper-Pearson) upper bound on the share of good documents beyond it stays within the
stratum's limit, with the error chance split over all rules and strata tested.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posturelab.workspace import stage

SYMBOLS = re.compile(r"[#*$%&|<>]")
CAPITALS = re.compile(r"[A-Z]")
#: Measures with a learned cutoff, each as a share of the text that lies between 0 and 1.
RULES = {
    "symbols": "n_symbols / nullif(word_chars, 0)",
    "capitals": "n_capitals / nullif(word_chars, 0)",
    "dup_lines": "n_dup_lines / nullif(n_lines, 0)",
}
#: Cutoffs tried: every hundredth.
STEPS = 100
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def measure(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text.  Words are runs of anything but ASCII white space.

    ``n_lines`` counts the lines that hold a word, ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` the words that lie in a window of five words found twice or more.
    """
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        len(SYMBOLS.findall(text)),
        len(lines) - len(set(lines)),
        _repeated(words),
        len(lines),
        len(CAPITALS.findall(text)),
    )


def _repeated(words: list[bytes], size: int = 5) -> int:
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple[bytes, ...], int] = {}
    inside = np.zeros(len(words) + 1, np.int64)
    for at, window in enumerate(windows):
        before = first.setdefault(window, at)
        if before != at:
            for start in (before, at):
                inside[start] += 1
                inside[start + size] -= 1
    return int((np.cumsum(inside[:-1]) > 0).sum())


def measures(docs: DataFrame, *carried: str) -> DataFrame:
    """``doc_id``, ``stratum`` (``lang``, empty if null), the counts of each text, ``base_failed``, and columns to carry along."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in text], columns=COUNTS)

    rows = docs.select(
        *carried, "doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("stratum"), counted(F.col("text").cast("string")).alias("c")
    )
    return rows.select(*carried, "doc_id", "stratum", "c.*").withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    )


def upper_bound(failures: int, trials: int, error: float) -> float:
    """Exact upper confidence bound of a binomial share: with chance ``1 - error`` the true share is no higher."""
    if failures >= trials:
        return 1.0
    k = np.arange(failures + 1)
    log_ways = np.array([math.lgamma(trials + 1) - math.lgamma(i + 1) - math.lgamma(trials - i + 1) for i in k])
    low, high = failures / trials, 1.0
    for _ in range(50):
        share = (low + high) / 2
        chance = np.exp(log_ways + k * math.log(share) + (trials - k) * math.log1p(-share)).sum() if share < 1 else 0.0
        low, high = (share, high) if chance > error else (low, share)
    return high


def cutoffs(measured: DataFrame, labels: DataFrame, false_rejection: float = 0.03, error: float = 0.05) -> DataFrame:
    """Learns the lowest safe cutoff of every rule in every stratum: ``stratum``, ``rule``, ``cutoff``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  The rules of a stratum together may reject at
    most the share ``false_rejection`` of its good documents; the promise fails in no stratum with
    chance ``1 - error``.  Going from loose to strict, the first cutoff that is not safe ends the
    search, so the number of cutoffs costs no confidence.  A rule without a safe cutoff, for lack of
    labels, has no row and rejects nothing.
    """
    good = labels.where("quality = 1").select("doc_id")
    judged = measured.where("not base_failed").join(good, "doc_id")
    steps = [F.struct(F.lit(name).alias("rule"), F.expr(f"int(ceil({STEPS} * coalesce({share}, 0)))").alias("step")) for name, share in RULES.items()]
    counts = judged.select("stratum", F.explode(F.array(*steps)).alias("s")).groupBy("stratum", "s.rule", "s.step").count()
    counts = stage(counts, "good-documents")
    tests = max(1, counts.select("stratum", "rule").distinct().count())
    each = false_rejection / len(RULES)

    def lowest_safe(rows: pd.DataFrame) -> pd.DataFrame:
        by_step = np.bincount(rows["step"], rows["count"], STEPS + 1).astype(int)
        total, beyond, best = int(by_step.sum()), 0, None
        for step in range(STEPS, -1, -1):  # beyond: good documents whose measure is above this step
            if upper_bound(beyond, total, error / tests) > each:
                break
            best = step
            beyond += int(by_step[step])
        found = rows[["stratum", "rule"]].head(0 if best is None else 1)
        return found.assign(cutoff=(best or 0) / STEPS)

    return counts.groupBy("stratum", "rule").applyInPandas(lowest_safe, "stratum string, rule string, cutoff double")


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: false for documents that fail a fixed rule or lie beyond a cutoff of their stratum."""
    wide = limits.groupBy("stratum").agg(*[F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"{r}_cutoff") for r in RULES])
    beyond = " or ".join(f"coalesce({share} > {name}_cutoff, false)" for name, share in RULES.items())
    return measured.join(stage(wide, "cutoffs"), "stratum", "left").withColumn("kept", F.expr(f"not (base_failed or {beyond})"))


def assess(docs: DataFrame, labels: DataFrame, false_rejection: float = 0.03, error: float = 0.05) -> DataFrame:
    """Judges every document: ``doc_id``, the counts of ``measure``, ``base_failed`` and ``kept``.

    Reads ``doc_id``, ``text`` and ``lang`` of ``docs``.  A null or empty text has no words and fails.  An empty
    table gives an empty result.
    """
    measured = stage(measures(docs), "measures")
    return judge(measured, cutoffs(measured, labels, false_rejection, error)).select("doc_id", *COUNTS, "base_failed", "kept")


def keep(docs: DataFrame, labels: DataFrame, false_rejection: float = 0.03, error: float = 0.05) -> DataFrame:
    """``docs`` without the documents that the rules reject, judged as by ``assess``.

    The texts are measured again as they are filtered, which costs less than to send them through a shuffle.
    """
    limits = cutoffs(stage(measures(docs), "measures"), labels, false_rejection, error)
    row = F.struct(*docs.columns).alias("row")
    inline = docs.select(row, "doc_id", "lang", "text")
    judged = judge(measures(inline, "row"), limits)
    return judged.where("kept").select("row.*")

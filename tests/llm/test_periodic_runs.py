"""Periodic runs against a plain search through all periods."""
import random

from corpus_rows import ODD_TEXTS, docs, prose
from posturelab.llm import periodic_runs


def plain_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > begin and end + period - begin >= max(least, 2 * period):
                found.setdefault((begin, end + period), period)
            begin = end + 1
    return sorted(((begin, end - begin, period) for (begin, end), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_many_small_texts():
    rnd = random.Random(1)
    for trial in range(600):
        letters = [b"a", b"b", b"c"][: rnd.randint(1, 3)]
        texts = [[rnd.choice(letters) for _ in range(rnd.randrange(50))] for _ in range(4)]
        texts[1] = texts[1][:7] + texts[1][7 : 7 + rnd.randint(1, 9)] * 4
        least = rnd.choice([2, 12])
        found = [[tuple(r) for r in runs.tolist()] for runs, _ in periodic_runs._searched(texts, least)]
        assert found == [plain_runs(text, least) for text in texts]


def test_runs_and_collapsed_texts_of_documents(spark, monkeypatch):
    loop = "a b " + "x y z " * 9 + "x q " + "no " * 40 + "end"
    texts = [*ODD_TEXTS, loop, loop, "same " * 5000, prose(4, 30) + "\n" + prose(4, 30)]
    rows = {r["doc_id"]: r for r in periodic_runs.detect(docs(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [tuple(r) for r in rows[i]["runs"]]
        if len(words) < 1000:
            assert runs == plain_runs(words, 12)
        kept = [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs)]
        assert rows[i]["collapsed"] == b" ".join(kept).decode()
    assert rows[10]["collapsed"] == "a b x y z q no end"
    assert [tuple(r) for r in rows[12]["runs"]] == [(0, 5000, 1)] and rows[12]["collapsed"] == "same"
    assert periodic_runs.detect(docs(spark, texts).limit(0)).count() == 0

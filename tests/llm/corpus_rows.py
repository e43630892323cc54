"""Small made-up tables for tests of the corpus operators, odd rows included."""
import os
import random

WORDS = "river stone quiet morning walk along green valley where birds sing and light falls on old wood near water".split()


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


COPY = prose(1, 80)
ODD_TEXTS = [None, "", " \t\n", "word", COPY, COPY, COPY + " end", prose(2, 20_000), "é ß 漢字 🎉  a\x85b", prose(3, 50)]


def docs(spark, texts):
    """Documents whose extra columns have names that operators use inside."""
    rows = [(i, t, "en", f"x{i}", -i, [i]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, runs string, start long, x array<int>")


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()

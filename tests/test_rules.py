"""Posture rules: worked examples, both sides of every threshold, and the label catalogue."""

from pyspark.sql import functions as F

import brute_force as B
from posturelab.config import CATALOGUE, CHANNELS
from posturelab.functions.rules import classify, grade_of, recommendation_of

# (seven channels in field order, expected posture id)
EXAMPLES = [
    ((800, 800, 800, 800, 20, 20, 100), 1),
    ((1010, 1010, 1010, 1010, 5, 5, 100), 2),
    ((1010, 1010, 1010, 1010, 5, 5, 130), 3),
    ((100, 100, 100, 1010, 40, 40, 100), 4),
    ((100, 1010, 1010, 1010, 40, 5, 100), 5),
    ((100, 100, 100, 1010, 60, 20, 100), 4),  # also matches the mid-seat rule, which comes later
    ((1010, 100, 100, 1010, 5, 40, 100), 7),
    ((0, 0, 0, 0, 80, 80, 90), 8),
    ((200, 199, 199, 199, 80, 80, 90), 1),  # 200 is not below 200
    ((1000, 1001, 1001, 1001, 5, 5, 130), 1),  # 1000 is not above 1000
    ((1001, 1001, 1001, 1001, 5, 5, 120), 2),  # 120 is not above 120
    ((100, 1010, 1010, 1010, 5, 40, 100), 1),
    ((-1, -1, -1, -1, 0, 0, 0), 8),
]


def test_examples(spark):
    df = spark.createDataFrame([vals for vals, _ in EXAMPLES], ", ".join(f"{c} int" for c in CHANNELS))
    got = [r.p for r in df.select(classify({c: F.col(c) for c in CHANNELS}).alias("p")).collect()]
    assert got == [pid for _, pid in EXAMPLES]
    for vals, pid in EXAMPLES:
        assert B.classify(dict(zip(CHANNELS, vals))) == pid


GRID = [
    ("pressure_one", (199, 200, 599, 600, 1000, 1001), 1),
    ("pressure_two", (199, 200, 599, 600, 1000, 1001), 6),
    ("pressure_three", (199, 200, 599, 600, 1000, 1001), 36),
    ("pressure_four", (199, 200, 599, 600, 1000, 1001), 216),
    ("distance_one", (30, 31, 50, 51), 1296),
    ("distance_two", (9, 10, 29, 30), 5184),
    ("angle", (120, 121), 20736),
]


def test_threshold_grid(spark):
    g = spark.range(41472)
    cols = {}
    for name, values, stride in GRID:
        arr = F.array(*[F.lit(v) for v in values])
        cols[name] = F.element_at(arr, (F.pmod(F.floor(F.col("id") / stride), F.lit(len(values))) + 1).cast("int"))
    grid = g.select(*[c.alias(n) for n, c in cols.items()])
    rows = grid.select("*", classify({c: F.col(c) for c in CHANNELS}).alias("p")).collect()
    counts = {}
    for r in rows:
        counts[r.p] = counts.get(r.p, 0) + 1
        assert r.p == B.classify(r.asDict())
    assert counts == {1: 40238, 2: 16, 3: 16, 4: 864, 5: 18, 7: 288, 8: 32}


def test_catalogue_labels(spark):
    df = spark.createDataFrame([(p.posture_id,) for p in CATALOGUE] + [(9,)], "posture_id int")
    got = df.select("posture_id", grade_of(F.col("posture_id")).alias("g"), recommendation_of(F.col("posture_id")).alias("r")).collect()
    table = {r.posture_id: (r.g, r.r) for r in got}
    assert table[1] == ("Good", "You're doing good")
    assert table[3] == ("Poor", "Lean towards the front")
    assert table[5] == ("Very Poor", "Sit Upright")
    assert table[6] == ("Poor", "Get into the chair more")
    assert table[8] == ("Not Sitting", "N/A")
    assert table[9] == (None, None)

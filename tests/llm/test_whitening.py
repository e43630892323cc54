"""Whitened embeddings against a decomposition of the whole covariance."""
import numpy as np
import pytest

from posturelab.llm import queries, whitening


def table(spark, rows):
    """Vectors, with extra columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, v, "a", 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, x string, n int")


def whole(rows):
    return np.floor(1024 * np.array(rows)).astype(np.int64) + 100_000


def test_components_of_unequal_scales(spark, work_dir):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((300, 12)) @ np.diag(4.0 ** -np.arange(12)) + rng.standard_normal(12)).tolist()
    odd = [None, [], [1.0, 2.0], [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [float("inf")] + [1.0] * 11]
    table(spark, good + odd).write.parquet(f"{work_dir}/embeddings.parquet")
    rows = queries.whitened_embeddings(spark, work_dir).toPandas().sort_values(["vec_id", "component"])
    x = whole(good)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    want = (x - x.mean(0)) @ axes / np.sqrt(values)
    got = rows["whitened"].to_numpy().reshape(300, 8)
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-6
    assert rows["component"].tolist() == list(range(1, 9)) * 300 and (rows["n"] == 300).all()
    exact = ((x.astype(object) * 300 - x.sum(0)) ** 2).sum(1)
    assert rows["deviation"].tolist() == np.repeat(exact, 8).tolist()
    assert rows["explained"].head(8).tolist() == pytest.approx(values / np.cov(x.T, bias=True).trace())
    assert rows["identity_error"].max() < 1e-9 and np.abs(got.T @ got / 300 - np.eye(8)).max() < 1e-9


def test_dependent_and_constant_columns(spark):
    rng = np.random.default_rng(3)
    rows = rng.integers(-50, 50, (60, 2)) @ [[1, 0, 1, 0], [0, 1, 1, 0]] + [0, 0, 0, 7]
    white, found = whitening.whiten(table(spark, rows.astype(float).tolist()), components=3)
    assert (found.variances > 0).tolist() == [True, True, False] and found.identity_error < 1e-9
    assert all(r["whitened"][2] is None and r["whitened"][0] is not None for r in white.collect())


def test_equal_vectors_and_an_empty_table(spark):
    white, found = whitening.whiten(table(spark, [[1.0, 2.0]] * 3))
    assert [(r["deviation"], r["whitened"]) for r in white.collect()] == [(0, [None, None])] * 3 and found.total == 0
    white, found = whitening.whiten(table(spark, [None]))
    assert found is None and white.count() == 0


def test_distances_beyond_a_long_are_null(spark):
    white, _ = whitening.whiten(table(spark, [[0.0], [1e9], [0.0]]))
    assert [r["deviation"] for r in white.orderBy("vec_id").collect()] == [None] * 3

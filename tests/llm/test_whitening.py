"""Whitening against a plain covariance of all rows, and rank-one updates against full solutions."""

import numpy as np
import pytest

from h2olake.llm import whitening


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n long, component string").repartition(5)


def cloud(seed, n, size):
    rng = np.random.default_rng(seed)
    spread = rng.normal(size=(size, size)) * np.linspace(3, 0.2, size)
    return (rng.normal(size=(n, size)) @ spread + rng.normal(size=size)).astype(np.float32)


@pytest.mark.parametrize("case", ["plain", "equal", "zeros", "first"])
def test_rank_one_update(case):
    rng = np.random.default_rng(4)
    values, vectors = np.linalg.eigh(np.cov(rng.normal(size=(12, 30))))
    row = rng.normal(size=12)
    if case == "equal":
        values[3:7] = values[3]
    if case == "zeros":
        row = vectors[:, 2] * 5
    if case == "first":
        values = np.zeros(12)
    want = vectors * values @ vectors.T + np.outer(row, row)
    got, turned = whitening.rank_one_update(values, vectors, row)
    assert np.allclose(turned * got @ turned.T, want, atol=1e-12)
    assert np.allclose(turned.T @ turned, np.eye(12), atol=1e-12)
    assert (np.diff(got) >= 0).all()


def test_whitening_matches_plain_covariance(spark):
    data = cloud(1, 700, 12)
    data[100:300] = data[100]  # one very common vector
    odd = [(None, None), (1, []), (2, [None] * 12), (3, [float("nan")] * 12), (4, [float("inf")] + [0.0] * 11)]
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(data)] + [(*o, None, None) for o in odd]
    got = whitening.whiten(vectors(spark, rows)).toPandas()
    x = np.floor(1024 * data.astype(np.float64)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    assert len(got) == 8 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for k, part in got.groupby("component"):
        part = part.sort_values("vec_id")
        want = (x - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        sign = np.sign(want @ part["whitened"].to_numpy())
        assert np.allclose(part["whitened"], sign * want, atol=1e-9)
        assert np.allclose(part["explained"], values[-k] / values.sum(), rtol=1e-9)
        assert part["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_small_and_flat_tables(spark):
    assert whitening.whiten(vectors(spark, [])).collect() == []
    assert whitening.whiten(vectors(spark, [(1, [0.5, 0.25], 1, "")])).collect() == []
    assert whitening.whiten(vectors(spark, [(i, [0.5, 0.25], 1, "") for i in range(9)])).collect() == []
    line = whitening.whiten(vectors(spark, [(i % 2 or None, [i / 4, 0.25], 1, "") for i in range(9)])).collect()
    assert [r.component for r in line] == [1] * 9 and sum(r.vec_id is None for r in line) == 5
    assert sum(r.whitened**2 for r in line) == pytest.approx(9)

"""Whitening against a plain eigendecomposition of all vectors at once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm.whitening import Spectrum, fit, whiten

SCHEMA = "vec_id bigint, embedding array<double>, part string, v string, state int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "x", 1) for i, v in enumerate(vectors)], SCHEMA)


def cloud(n, size, centre, seed=1):
    rng = np.random.default_rng(seed)
    return np.floor(rng.normal(size=(n, size)) * np.linspace(1, 40, size) @ rng.normal(size=(size, size))) + centre


@pytest.mark.parametrize("n, size, centre", [(1500, 24, 0), (1500, 24, 1e6), (6, 24, 1e6), (40, 1, 3), (300, 7, -50)])
def test_rank_one_updates_and_merges(n, size, centre):
    x = cloud(n, size, centre)
    x = np.vstack([x, x[:n // 3]])
    one, other = Spectrum(size), Spectrum(size)
    for v in x[:n // 4]:
        one.add(v)
    for v in x[n // 4:]:
        other.add(v)
    one.merge(other)
    moved = x - x.mean(axis=0)
    want = moved.T @ moved
    assert one.n == len(x) and np.allclose(one.mean, x.mean(axis=0), rtol=1e-13)
    assert np.abs(one.basis * one.values @ one.basis.T - want).max() <= 1e-11 * np.abs(want).max()
    assert np.abs(one.basis.T @ one.basis - np.eye(size)).max() < 1e-11


def test_whitened_vectors_equal_whole_decomposition(spark):
    x = cloud(700, 9, 1e6)
    odd = [None, [], [1.0] * 8 + [None], [float("nan")] * 9, [float("inf")] * 9, [1.0, 2.0]]
    rows = table(spark, x.tolist() + odd).repartition(40)
    basis = fit(rows, components=4)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert basis.n == 700 and np.allclose(basis.variances, values[::-1][:4], rtol=1e-12)
    assert basis.total_variance == pytest.approx(values.sum()) and basis.identity_error < 1e-10
    got = {r["vec_id"]: r["w"] for r in rows.select("vec_id", whiten(F.col("embedding"), basis).alias("w")).collect()}
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([got[i] for i in range(700)])
    assert np.abs(found * np.sign(found[0] * want[0]) - want).max() < 1e-9
    assert all(got[i] is None for i in range(700, 706))


def test_directions_without_variance_are_left_out(spark):
    flat = [[float(i), 2.0 * i, 5.0] for i in range(9)]
    assert fit(table(spark, flat)).axes.shape == (3, 1)
    for vectors in ([], [None], [[1.0, 2.0]] * 3):
        rows = table(spark, vectors)
        basis = fit(rows)
        assert basis.axes.shape[1] == 0 and basis.identity_error == 0
        assert [r[0] for r in rows.select(whiten(F.col("embedding"), basis)).collect()] == [[] if v else None for v in vectors]

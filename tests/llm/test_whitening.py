"""Whitened vectors against the full covariance matrix, on made-up vectors."""

import numpy as np
import pytest

from doorknock.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, vector array<long>, component string, n int"


def whitened(spark, rows, **how):
    return whiten_vectors(spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA), **how).collect()


@pytest.mark.parametrize("dimensions", [5, 60])
def test_equals_full_eigendecomposition(spark, dimensions):
    draw = np.random.default_rng(3)
    x = np.floor(draw.standard_normal((700, dimensions)) * np.linspace(20, 400, dimensions)).astype(int) + 100_000
    odd = [(900, None), (901, [None] + [1] * (dimensions - 1))]
    got = whitened(spark, [*enumerate(x.tolist()), *odd], components=4)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 700)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    want = centred @ vectors / np.sqrt(values)
    y = np.zeros((700, 4))
    for r in got:
        y[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 700 and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / centred.var(axis=0).sum(), rel=1e-10)
        assert r["deviation"] == sum((700 * int(a) - int(b)) ** 2 for a, b in zip(x[r["vec_id"]], x.sum(axis=0)))
    assert len(got) == 2800
    assert np.abs(y * np.sign((y * want).sum(axis=0)) - want).max() < 1e-8


def test_odd_tables(spark):
    assert whitened(spark, []) == [] == whitened(spark, [(1, None)])
    assert whitened(spark, [(1, [5, 6]), (2, [5, 6])]) == []
    assert {r["component"] for r in whitened(spark, [(1, [5, 6]), (1, [5, 6]), (None, [5]), (3, []), (4, [7, 7])])} == {1, 2}
    assert {r["deviation"] for r in whitened(spark, [(1, [2 ** 40]), (2, [0])])} == {None}

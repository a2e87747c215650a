"""Whitening, compared with an eigendecomposition of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm.whitening import fit_whitening, grid_points, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, point string"  # the last two clash with names used inside


def plain(points: np.ndarray):
    distinct = np.unique(points, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    return n, sums, values[::-1], vectors[:, ::-1]


def run(spark, rows, count=16):
    points = grid_points(spark.createDataFrame(rows, SCHEMA))
    model = fit_whitening(points.select("point").distinct(), count)
    return model and whiten(points, model).orderBy("vec_id", "component").toPandas()


def test_components_equal_the_eigenvectors(spark):
    rng = np.random.default_rng(4)
    raw = (rng.normal(size=(300, 12)) * np.geomspace(1, 0.05, 12)) @ rng.normal(size=(12, 12))
    raw[250:] = raw[0]  # one vector stands many times
    rows = [(i, row.tolist(), 1, "x") for i, row in enumerate(raw)]
    odd = [(900, None, 1, "x"), (901, [None] * 12, 1, "x"), (902, [float("nan")] * 12, 1, "x"), (903, [float("inf")] * 12, 1, "x"),
           (904, [1.0], 1, "x"), (905, [], 1, "x")]
    got = run(spark, rows + odd, 8)
    points = np.floor(64 * raw.astype(np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, sums, values, vectors = plain(points)
    want = ((n * points - sums) / n) @ vectors[:, :8] / np.sqrt(values[:8])
    assert sorted(set(got["vec_id"])) == list(range(300)) and set(got["n"]) == {n}
    np.testing.assert_allclose(np.abs(got["whitened"].to_numpy().reshape(-1, 8)), np.abs(want), atol=1e-8)
    np.testing.assert_allclose(got["explained"][:8], values[:8] / values.sum(), rtol=1e-9)
    assert got["deviation"][::8].tolist() == ((n * points - sums) ** 2).sum(axis=1).tolist()
    assert got["identity_error"].max() < 1e-9


def test_dependent_columns_have_no_component(spark):
    rng = np.random.default_rng(5)
    a = rng.integers(-400, 400, size=(200, 3)) / 64
    rows = [(i, [*map(float, r), float(r[0] + r[1]), 2.0], 1, "x") for i, r in enumerate(a)]
    got = run(spark, rows)
    assert set(got["component"]) == {1, 2, 3} and got["identity_error"].max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, 1, "x")]])
def test_no_vectors(spark, rows):
    assert run(spark, rows) is None


def test_equal_vectors_have_no_component(spark):
    assert len(run(spark, [(i, [1.0, 2.0], 1, "x") for i in range(3)])) == 0

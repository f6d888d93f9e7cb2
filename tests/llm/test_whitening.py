"""Whitened vectors and their eigenvectors against direct computations."""

import numpy as np
import pytest

from ordersmith.llm.whitening import refined_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


@pytest.mark.parametrize(
    "values",
    [np.linspace(1, 2, 40), [1.0] * 6 + [1 + 1e-9, 1 + 3e-7] + [3.0] * 4, [0.0] * 9 + [2.0], 1 + 1e-12 * np.arange(12), [5.0]],
)
def test_eigenvectors_in_double_precision(values):
    values = np.sort(values)[::-1]
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))[0]
    matrix = (basis * values) @ basis.T
    got, vectors = refined_eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(got - values).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * got).max() < 1e-13


def test_whitened_coordinates(spark):
    draw = np.random.default_rng(8)
    vectors = (draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)) + 3).astype(np.float32)
    rows = [(k // 2, v.tolist(), 0, "c") for k, v in enumerate(vectors)]
    odd = [None, [], [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6, [2e12] * 6]
    docs = spark.createDataFrame(rows + [(None, v, 0, "c") for v in odd], SCHEMA).repartition(5)
    got = whiten(docs, 4).toPandas()
    assert len(got) == 1600 and (got.n == 400).all() and got.identity_error.max() < 1e-12

    grid = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    centred = grid - grid.sum(0) / 400
    values, axes = np.linalg.eigh(centred.T @ centred / 400)
    expected = np.sort(np.abs(centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])), 0)
    for k in range(4):
        part = got[got.component == k + 1]
        assert np.abs(np.sort(part.whitened.abs()) - expected[:, k]).max() < 1e-10
        assert abs(part.explained.iloc[0] - values[::-1][k] / values.sum()) < 1e-13
    exact = [sum((400 * int(x) - int(s)) ** 2 for x, s in zip(row, grid.sum(0))) for row in grid]
    assert sorted(map(int, got[got.component == 1].deviation)) == sorted(exact)


def test_no_variance_other_lengths_and_no_rows(spark):
    docs = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (1, [1.0, 2.0], 0, ""), (2, [5.0], 0, "")], SCHEMA)
    got = sorted((r["vec_id"], r["component"], r["n"], r["whitened"], r["explained"]) for r in whiten(docs).collect())
    assert got == [(1, 1, 2, None, 0.0)] * 2 + [(1, 2, 2, None, 0.0)] * 2 + [(2, 1, 1, None, 0.0)]
    assert whiten(docs.where("false")).count() == 0

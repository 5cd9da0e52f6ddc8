"""Whitening against numpy's own decompositions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseline.llm.queries import whitened_vectors
from caseline.llm.whitening import bidiagonal, fit_whitening, rounded_vectors, singular_directions, squared_singular_values, whitened

random = np.random.default_rng(7)
ROTATED = np.linalg.qr(random.normal(size=(30, 30)))[0]


@pytest.mark.parametrize("matrix", [
    random.normal(size=(1, 1)), random.normal(size=(2, 2)), random.normal(size=(70, 70)), np.eye(12), np.zeros((4, 4)),
    np.outer(random.normal(size=9), random.normal(size=9)),
    ROTATED @ np.diag([3, 3, 3 + 1e-9, 3 - 1e-12, *[1] * 26]) @ ROTATED,
    np.triu(random.normal(size=(30, 30))) * np.logspace(0, -30, 30)[:, None],
    np.triu(random.normal(size=(30, 30))) * np.logspace(-30, 0, 30)[:, None],
], ids=["one", "two", "many", "equal", "zero", "one direction", "close", "falling", "rising"])
def test_singular_values_and_directions(matrix):
    a, b, right = bidiagonal(matrix)
    squares = squared_singular_values(a, b)
    size = max(np.abs(matrix).max(), 1e-9) * len(matrix)
    assert np.sqrt(squares) == pytest.approx(np.linalg.svd(matrix, compute_uv=False), abs=1e-14 * size)
    directions = singular_directions(a, b, squares[:4]) @ right.T
    assert np.abs(directions @ directions.T - np.eye(len(directions))).max() < 1e-13
    assert np.abs(directions @ matrix.T @ matrix - squares[:4, None] * directions).max() < 1e-13 * size**2


def test_whitened_rows(spark):
    points = random.normal(size=(500, 6)) * [3, 2, 1, 0.5, 0.2, 0] + 5
    rows = [(i, [float(c) for c in p]) for i, p in enumerate(points)]
    odd = [(900, None), (901, []), (902, [None] * 6), (903, [float("nan")] * 6), (904, [float("-inf")] + [0.0] * 5), (905, [1.0]), (None, rows[0][1])]
    table = spark.createDataFrame([*rows, *rows[:300], *odd], "id long, embedding array<double>").withColumn("x", F.lit("kept out"))
    rounded = rounded_vectors(table, "id")
    model = fit_whitening(rounded, components=4)
    x = np.unique(np.floor(256 * points), axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert (model.n, model.sums) == (500, x.sum(0).astype(int).tolist())
    assert model.variances == pytest.approx(values[::-1][:4], rel=1e-12)
    assert model.total_variance == pytest.approx(values.sum()) and model.identity_error < 1e-12
    assert np.abs(np.abs(model.directions @ vectors[:, ::-1][:, :4]) - np.eye(4)).max() < 1e-10
    got = whitened(rounded, model).collect()
    assert len(got) == 801 and sum(r.id is None for r in got) == 1
    for r in got:
        own = np.floor(256 * points[r.id or 0])
        assert int(r.deviation) == sum((500 * int(c) - s) ** 2 for c, s in zip(own, model.sums))
        assert r.whitened == pytest.approx((own - x.mean(0)) @ model.directions.T / np.sqrt(model.variances))


def test_without_variance(spark):
    same = rounded_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id int, embedding array<float>"))
    model = fit_whitening(same, 4)
    assert (model.n, len(model.variances)) == (1, 0)
    assert [(r.whitened, int(r.deviation)) for r in whitened(same, model).collect()] == [([], 0)] * 2
    none = same.where("false")
    assert whitened(none, fit_whitening(none, 4)).count() == 0
    far = rounded_vectors(spark.createDataFrame([(1, [1e12]), (2, [-1e12])], "vec_id int, embedding array<double>"))
    assert [int(r.deviation) for r in whitened(far, fit_whitening(far, 1)).collect()] == [(512 * 10**12) ** 2] * 2


def test_embeddings_of_a_folder(spark, sf0001):
    rows = whitened_vectors(spark, sf0001).collect()
    assert len(rows) == 4 * spark.read.parquet(f"{sf0001}/embeddings.parquet").count()
    assert {r.component for r in rows} == {1, 2, 3, 4} and all(r.identity_error < 1e-4 and r.deviation >= 0 for r in rows)

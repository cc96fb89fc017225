"""Whitening against a direct eigendecomposition (made-up vectors)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int"


def _whole(c):
    return F.floor(c * 64) + 1_000_000


def test_components_equal_the_eigenvectors(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(3000, 40)) * np.linspace(2.0, 1.0, 40) @ np.linalg.qr(draw.normal(size=(40, 40)))[0]).astype(np.float32)
    odd = [None, [], [1.0] * 39 + [None], [1.0] * 39 + [float("nan")], [1.0] * 39 + [float("inf")], [1.0] * 5]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(10_000 + i, v, 0) for i, v in enumerate(odd)] + [(7, vectors[7].tolist(), 0), (None, vectors[8].tolist(), 0)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA), _whole, components=12).toPandas()
    x = np.floor(64 * np.vstack([vectors, vectors[7:9]]).astype(float)).astype(np.int64) + 1_000_000
    n = len(x)
    assert len(got) == 12 * n and set(got["n"]) == {n} and set(got["component"]) == set(range(1, 13))
    centred = x - x.sum(axis=0) / n
    values, vecs = np.linalg.eigh(centred.T @ centred / n)
    values, vecs = values[::-1], vecs[:, ::-1]
    table = got[got["vec_id"].between(0, 2999) & (got["vec_id"] != 7)].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (centred @ vecs[:, :12] / np.sqrt(values[:12]))[[i for i in range(3000) if i != 7]]
    assert np.allclose(table * np.sign((table * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(got.groupby("component")["explained"].first(), values[:12] / values.sum(), rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    deviations = np.square(n * x - x.sum(axis=0)).sum(axis=1)
    assert (got[got["vec_id"] == 5]["deviation"] == deviations[5]).all() and len(got[got["vec_id"] == 7]) == 24


def test_tables_without_variance(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA), _whole).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA), _whole).count() == 0
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], 0) for i in range(10)], SCHEMA), _whole).toPandas()
    assert set(line["component"]) == {1} and line["explained"][0] == pytest.approx(1.0)

"""Whitening against a full eigendecomposition on one machine."""

from __future__ import annotations

import numpy as np
import pytest

from hotelpulse.llm import whitening


def _expected(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.floor(vectors * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True).reshape(x.shape[1], -1))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    return (x - fit.mean(axis=0)) @ directions / np.sqrt(values), deviation, values / np.trace(np.cov(fit.T.astype(float), bias=True))


def test_whitened_vectors_match_a_full_decomposition(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(700, 40)).round(2)  # forty dimensions of nearly equal variance
    vectors[100:300] = vectors[5]  # copies must not weigh
    odd = [(900, None), (901, []), (902, [float("nan")] + [1.0] * 39), (903, [1.0]), (904, [None] + [1.0] * 39), (905, [float("inf")] * 40)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = whitening.whitened_embeddings(df).toPandas().sort_values(["vec_id", "component"])
    whitened, deviation, explained = _expected(vectors)
    assert got["vec_id"].tolist() == np.repeat(np.arange(700), 4).tolist() and got["component"].tolist() == [1, 2, 3, 4] * 700
    assert got["n"].unique().tolist() == [500] and got["deviation"].tolist() == np.repeat(deviation, 4).tolist()
    ours = got["whitened"].to_numpy().reshape(-1, 4)
    assert np.abs(ours * np.sign((ours * whitened).sum(axis=0)) - whitened).max() < 1e-8
    assert np.allclose(got["explained"][:4], explained) and got["identity_error"].max() < 1e-9


def test_few_dimensions_and_equal_vectors(spark):
    def count(rows):
        df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string")
        return [tuple(r) for r in whitening.whitened_embeddings(df).groupBy("component").count().orderBy("component").collect()]

    assert count([]) == []
    assert count([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], None)]) == []
    assert count([(1, [1.0, 2.0], ""), (None, [1.0, 3.0], None), (1, [1.0, 3.0], "a")]) == [(1, 3)]
    line = [(i, [float(i * j) for j in range(30)], "") for i in range(50)]  # one direction of thirty
    assert count(line) == [(1, 50)]


def test_sums_beyond_64_bits(spark):
    df = spark.createDataFrame([(1, [3e16, 0.0]), (2, [-3e16, 1.0]), (3, [0.0, 2.0])], "vec_id long, embedding array<double>")
    got = whitening.whitened_embeddings(df).filter("component = 1").orderBy("vec_id").collect()
    assert [r.deviation for r in got][:2] == [None, None] and abs(got[0].whitened) == pytest.approx(1.5**0.5)

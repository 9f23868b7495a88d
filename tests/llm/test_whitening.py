"""Whitening compared with a direct eigendecomposition."""

import numpy as np
import pytest

from spokes.llm.whitening import Spectrum, whiten

SCHEMA = "vec_id long, embedding array<float>"


def expected(vectors):
    x = np.floor(np.asarray(vectors, np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    values, components = np.linalg.eigh(np.cov(fitted.T, bias=True))
    order = np.argsort(values)[::-1]
    return x, fitted, values[order], components[:, order]


def test_equals_a_direct_decomposition(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(400, 20)) * np.linspace(0.2, 3, 20) + 5).astype(np.float32)
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # Made up for the test: vectors that can't be used.
    odd = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [float("inf")] + [0.0] * 19), (904, []), (905, [1.0])]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "'x' as x", "1 as n").repartition(5)).toPandas()
    x, fitted, values, components = expected(vectors)
    n, sums = len(fitted), fitted.sum(0)
    assert len(got) == 400 * 16 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    deviation = ((n * x - sums) ** 2).sum(1)
    for component, part in got.groupby("component"):
        part = part.sort_values("vec_id")
        assert part.deviation.tolist() == deviation.tolist()
        assert part.explained.iloc[0] == pytest.approx(values[component - 1] / values.sum(), rel=1e-9)
        want = (x - sums / n) @ components[:, component - 1] / np.sqrt(values[component - 1])
        assert np.abs(np.abs(part.whitened) - np.abs(want)).max() < 1e-8


def test_fewer_components_than_asked_for(spark):
    rows = [(i, [float(i % 3), 1.0, 2.0]) for i in range(9)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 9 and {r.component for r in got} == {1} and {r.n for r in got} == {3}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_varies(spark, rows):
    found = whiten(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.collect() == []


@pytest.mark.parametrize("kind", ["spread", "repeated axes", "few directions"])
def test_rank_one_updates(kind):
    rng = np.random.default_rng(2)
    make = {"spread": lambda: rng.normal(size=12) * np.geomspace(1e-4, 10, 12), "repeated axes": lambda: np.eye(12)[rng.integers(12)] * 3,
            "few directions": lambda: np.r_[rng.integers(0, 3, 4), np.zeros(8)].astype(float)}[kind]
    halves, total = (Spectrum.empty(12), Spectrum.empty(12)), np.zeros((12, 12))
    for i in range(200):
        vector = make()
        halves[i % 2].add(vector)
        total += np.outer(vector, vector)
    halves[0].merge(halves[1])
    values, vectors = halves[0].values, halves[0].vectors
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-11
    assert np.abs(vectors * values @ vectors.T - total).max() < 1e-11 * values[-1]

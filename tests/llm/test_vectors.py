"""Vector searches against brute force over random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from plantwatch.llm.hilbert import hilbert_keys
from plantwatch.llm.nearest import nearest_vectors
from plantwatch.llm.top_products import largest_products


@pytest.fixture(scope="module")
def vectors():
    """Clusters, a vector repeated often, and rows that take no part."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(20, 16))[rng.integers(0, 20, 1500)] + 0.3 * rng.normal(size=(1500, 16))
    x[600:1000] = x[600]
    return x


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(5000, None), (5100, []), (5200, [float("nan")] * 16), (5300, [1.0, None] * 8), (5400, [float("inf")] * 16), (None, [1.0] * 16)]
    return spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")


def _want(scores: np.ndarray, query: int) -> list[int]:
    order = np.lexsort((np.arange(len(scores)), scores))
    return [int(k) for k in order if k != query][:10]


def test_hilbert_steps_are_one_cell_long():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = grid[np.argsort(hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors(table, vectors):
    got: dict = {}
    for r in nearest_vectors(table).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
        assert r.score == np.sqrt(((vectors[r.query_id] - vectors[r.vec_id]) ** 2).sum())
    assert set(got) == set(range(0, 1500, 100))
    hits = [k in got[q] for q in got for k in _want(np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1)), q)]
    assert np.mean(hits) >= 0.9


def test_largest_products_are_exact(table, vectors):
    whole = np.floor(1024 * vectors).astype(np.int64)
    got: dict = {}
    for r in sorted(largest_products(table).collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 1500, 100):
        products = whole @ whole[q]
        assert got[q] == [(k, int(products[k])) for k in _want(-products, q)]


@pytest.mark.parametrize("count", [1, 2, 6, 11, 12])
def test_small_tables_return_every_candidate(spark, count):
    rng = np.random.default_rng(count)
    table = spark.createDataFrame([(k, rng.normal(size=4).tolist(), 1.0, 2) for k in range(count)], "vec_id long, embedding array<double>, score double, rank int")
    for search in (nearest_vectors, largest_products):
        found = search(table, every=1).groupBy("query_id").count().collect()
        assert {r.query_id: r["count"] for r in found} == ({k: min(count - 1, 10) for k in range(count)} if count > 1 else {})
        assert search(table.limit(0)).count() == 0

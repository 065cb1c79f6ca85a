"""Exact vector search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from taxiflow.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, rank int"


def _expected(ids: list[int], vectors: np.ndarray, queries: list[int], k: int) -> set[tuple]:
    scores = vectors @ vectors.T
    rows = set()
    for q in queries:
        at = ids.index(q)
        best = sorted((-int(s), i) for s, i in zip(scores[at], ids, strict=True) if i != q)[:k]
        rows |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    return rows


@pytest.mark.parametrize("shard", [100, 16_384])
def test_equals_all_inner_products(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", shard)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(1)
    raw = rng.normal(size=(700, 6)).astype("float32")
    raw[100:400] = raw[0]  # many copies, so many ties
    raw[400] = 0
    rows = [(i, v.tolist(), 0) for i, v in enumerate(raw)]
    table = spark.createDataFrame(rows, SCHEMA)
    vectors = vector_search.whole_vectors(table, "embedding")
    found = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
    whole = np.floor(256 * raw.astype(float)).astype(np.int64)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in found.collect()} == _expected(list(range(700)), whole, list(range(0, 700, 50)), 5)


def test_scores_beyond_doubles_are_exact():
    vectors = np.array([[1 << 29, 1], [1 << 29, 3], [1 << 29, 2], [5, 5]])
    tree = vector_search.MTree(np.arange(4), vectors, 3)
    assert tree.search(9, np.array([1 << 29, 1]), 2) == [(-(1 << 58) - 3, 1), (-(1 << 58) - 2, 2)]


def test_skips_vectors_too_far_to_score(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 50)
    rng = np.random.default_rng(2)
    centres = 1000 * np.eye(8)
    whole = np.round(centres[rng.integers(8, size=800)] + rng.normal(scale=5, size=(800, 8))).astype(np.int64)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)], "vec_id long, vector array<long>")
    visits = []
    search = vector_search._search

    def counted(placed, sizes, asking, k):
        visits.append(asking.count() / len(sizes))
        return search(placed, sizes, asking, k)

    monkeypatch.setattr(vector_search, "_search", counted)
    queries = list(range(0, 800, 50))
    found = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
    assert {tuple(r) for r in found.collect()} == _expected(list(range(800)), whole, queries, 5)
    assert sum(visits) < len(queries) / 2  # of all pivots, a query visits less than half


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 0), (50, None, 0), (51, [None, 1.0], 0), (52, [float("nan"), 1.0], 0),
            (53, [float("inf"), 1.0], 0), (54, [-0.001, 2.0], 0), (55, [], 0)]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, SCHEMA), "embedding")
    found = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    assert [tuple(r) for r in found] == [(0, 1, 54, -256)]
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0

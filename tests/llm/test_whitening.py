"""Whitening: exact covariances, identity covariance of the result, constant dimensions, odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from taxiflow.llm import queries, whitening


def _embeddings(spark, path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def test_pair_squares_give_exact_covariances():
    rng = np.random.default_rng(1)
    x = rng.integers(-50, 50, (400, 7)) + rng.integers(-9, 9, (400, 1))
    found = whitening.covariances(len(x), x.sum(axis=0).tolist(), whitening.pair_squares(x).tolist())
    assert np.allclose(found, np.cov(x.T, bias=True), rtol=1e-13, atol=1e-11)
    huge = x * 10**9  # squares beyond 64 bits stay exact
    assert whitening.pair_squares(huge).tolist() == [10**18 * v for v in whitening.pair_squares(x).tolist()]


def test_result_has_identity_covariance_and_exact_deviations(spark, tmp_path):
    rng = np.random.default_rng(2)
    mixed = rng.normal(size=(900, 40)) * np.linspace(2, 0.1, 40) @ np.linalg.qr(rng.normal(size=(40, 40)))[0] + 3
    rows = [(i, [float(np.float32(v)) for v in row], 0) for i, row in enumerate(mixed)]
    found = queries.whitened_vectors(spark, _embeddings(spark, tmp_path, rows)).collect()
    assert len(found) == 900 * 32
    x = np.array([[math.floor(64 * v) + 1_000_000 for v in row] for _, row, _ in rows], object)
    sums = x.sum(axis=0)
    deviations = ((900 * x - sums) ** 2).sum(axis=1)
    white = np.empty((900, 32))
    for r in found:
        assert r.n == 900 and r.deviation == deviations[r.vec_id] and r.identity_error < 1e-9
        white[r.vec_id, r.component - 1] = r.whitened
    assert np.allclose(np.cov(white.T, bias=True), np.eye(32), atol=1e-9)
    values = np.sort(np.linalg.eigvalsh(np.cov(x.T.astype(float), bias=True)))[::-1]
    explained = {r.component: r.explained for r in found}
    assert [explained[k + 1] for k in range(32)] == pytest.approx((values / values.sum())[:32].tolist())


def test_odd_rows(spark, tmp_path):
    bad = [(10, None, 1), (11, [1.0, None, 2.0], 1), (12, [1.0, math.nan, 2.0], 1), (13, [1.0, math.inf, 2.0], 1), (14, [], None)]
    good = [(1, [1.0, 5.0, 0.5], 1), (1, [1.0, 5.0, 0.5], 1), (2, [2.0, 5.0, 0.25], 1), (3, [-3.0, 5.0, 9.0], None)]
    found = queries.whitened_vectors(spark, _embeddings(spark, tmp_path / "a", bad + good)).collect()
    # The second dimension never changes, so two components remain.
    assert sorted((r.vec_id, r.component) for r in found) == [(1, 1), (1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2)]
    assert {r.n for r in found} == {4} and all(r.identity_error < 1e-9 for r in found)
    assert queries.whitened_vectors(spark, _embeddings(spark, tmp_path / "b", bad)).count() == 0
    assert queries.whitened_vectors(spark, _embeddings(spark, tmp_path / "c", good[:2])).count() == 0

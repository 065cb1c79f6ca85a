"""Mixing sources: targets by hand, totals near targets, whole copies, odd rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from taxiflow.llm import mixing
from tests.llm.rows import ODD, SCHEMA, documents, random_text


def _targets(sizes: list[int]) -> list[float]:
    """Shares by weight 1, 2, 3; what exceeds three times a source goes to the others until none does."""
    weights = [i % 3 + 1 for i in range(len(sizes))]
    capped: set[int] = set()
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        rest = sum(sizes) - sum(3 * sizes[i] for i in capped)
        share = {i: rest * weights[i] / sum(weights[j] for j in free) for i in free}
        over = {i for i in free if share[i] > 3 * sizes[i]}
        if not over:
            return [3.0 * sizes[i] if i in capped else share[i] for i in range(len(sizes))]
        capped |= over


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1000, 10, 10, 500], [5, 5000, 1, 1, 70, 2], [7], [100, 200, 300], [1, 0, 3], [0, 2, 3, 1, 0]])
def test_targets_match_repeated_sharing(spark, sizes):
    table = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table, (1, 2, 3), 3).collect()}
    assert [found[f"s{i}"] for i in range(len(sizes))] == pytest.approx(_targets(sizes))


def test_taken_words_come_near_targets_in_whole_copies(spark):
    rng = random.Random(3)
    rows = [(i, random_text(rng, rng.choice((5, 40, 300))), "en", rng.choice("aaaab") if i % 9 else None, 0) for i in range(900)]
    found = mixing.mixed_words(documents(spark, rows)).collect()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in found:
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert len(found) == 900
    for source in target:
        assert taken[source] == pytest.approx(target[source], rel=0.01)
    again = mixing.mixed_words(documents(spark, rows[::-1])).collect()
    assert {(r.doc_id, r.taken) for r in found} == {(r.doc_id, r.taken) for r in again}


def test_odd_rows_and_clashing_columns(spark):
    docs = documents(spark, ODD, clashing=True)
    words = {r.doc_id: r.size for r in mixing.mixed_words(docs).collect()}
    assert words == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in ODD}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} >= {1, 2, 3}
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_named_source_without_words(spark):
    docs = documents(spark, [(1, "", "en", "empty", 0), (2, "a b c", "en", "full", 5), (3, "d e", "en", "full", 3), (4, " ", "en", None, 1)])
    found = {r.doc_id: (r.source_size, r.target, r.taken) for r in mixing.mixed_words(docs).collect()}
    assert found == {1: (0, 0.0, 0), 2: (5, 5.0, 3), 3: (5, 5.0, 2), 4: (0, 0.0, 0)}
    assert sorted(r.doc_id for r in mixing.mix(docs).collect()) == [1, 2, 3, 4]
    assert mixing.mix(docs.where("doc_id = 1")).count() == 1

"""SimHash groups against all pairs of fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from taxiflow.llm import simhash
from tests.llm.rows import ODD, SCHEMA, documents, random_text


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = [random_text(rng, 60) for _ in range(40)]
    for base in texts[:12]:
        for _ in range(4):
            words = base.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0]] * 5 + [None, "", "Two words", "two WORDS"]
    prints = {i: _fingerprint(t) for i, t in enumerate(texts)}
    found = simhash.near_duplicates(documents(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == _groups(prints, 4)


@pytest.mark.parametrize("tree_size", [8, 512])
def test_fingerprint_chains_link_across_blocks(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    rng = np.random.default_rng(2)
    values = set()
    for _ in range(20):  # chains of fingerprints that drift apart bit by bit, and lone ones
        value = int(rng.integers(0, 2**63))
        for _ in range(12):
            values.add(value)
            for b in rng.integers(0, 64, 3).tolist():
                value ^= 1 << b
    prints = {v - 2**64 if v >= 2**63 else v: v for v in values}
    table = spark.createDataFrame([(s,) for s in prints], "fingerprint long")
    roots = {r.node: r.component for r in simhash.connected_components(simhash.linked_fingerprints(table, 4)).collect()}
    assert {s: roots.get(s, s) for s in prints} == _groups(prints, 4)


def test_odd_rows_and_one_per_group(spark):
    docs = documents(spark, ODD, clashing=True)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 6, 7]
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0

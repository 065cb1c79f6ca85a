"""Repeated strings against a count of all strings of the length."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from taxiflow.llm import repeats
from tests.llm.rows import ODD, SCHEMA, documents


def _kept(texts: dict[int, str | None], length: int) -> dict[int, tuple[bytes, int]]:
    data = {i: (t or "").encode() for i, t in texts.items()}
    uses = Counter(d[a : a + length] for d in data.values() for a in range(len(d) - length + 1))
    result = {}
    for i, d in data.items():
        gone = [False] * len(d)
        for a in range(len(d) - length + 1):
            if uses[d[a : a + length]] > 1:
                gone[a : a + length] = [True] * length
        spans = sum(g and not before for before, g in zip([False, *gone], gone, strict=False))
        result[i] = bytes(b for b, g in zip(d, gone, strict=True) if not g), spans
    return result


@pytest.mark.parametrize(("together", "alphabet"), [(256, "abcdefgh é"), (3, "abcdefgh é"), (3, "ab")])
def test_equals_a_count_of_all_strings(spark, monkeypatch, together, alphabet):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    rng = random.Random(together)

    def noise(n: int) -> str:
        return "".join(rng.choice(alphabet) for _ in range(n))

    shared = [noise(n) for n in (25, 39, 40, 41, 60, 200)]
    texts = {i: "".join(rng.choice(shared) if rng.random() < 0.4 else noise(rng.randrange(30)) for _ in range(6)) for i in range(150)}
    texts |= {200: texts[0], 201: "z" * 300, 202: None, 203: "", 204: noise(39), 205: "xy" * 45}
    found = repeats.without_repeats(documents(spark, list(texts.items())), 40).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in found} == _kept(texts, 40)


def test_many_identical_rows(spark):
    rng = random.Random(5)
    text = "".join(rng.choice("abcd ") for _ in range(2000))
    rows = [(1, text)] * 600 + [(2, text[500:600] + "!" * 30 + text[900:1000]), (3, "?" + text[:39])]
    found = repeats.without_repeats(documents(spark, rows), 40).collect()
    assert {(r.doc_id, bytes(r.kept)) for r in found} == {(1, b""), (2, b"!" * 30), (3, ("?" + text[:39]).encode())}
    assert len(found) == len(rows)


def test_odd_rows(spark):
    found = repeats.without_repeats(documents(spark, ODD, clashing=True), 20).collect()
    left = {r.doc_id: bytes(r.kept) for r in found}
    assert len(found) == len(ODD) and left[4] == left[5] == left[7] == b"" and left[None] == b"A row without an id."
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0

"""Bottom-k sketches: exact on short texts, mergeable, near the truth on long ones; edits with successors."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from taxiflow.llm import neighbours, queries, sketches
from tests.llm.rows import ODD, SCHEMA, documents, random_text


def _shingles(text: str) -> set[tuple]:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_estimates_come_near_the_truth():
    rng = random.Random(1)
    a = random_text(rng, 4000)
    b = " ".join(a.split()[:3000] + random_text(rng, 1000).split())
    x, y = _shingles(a), _shingles(b)
    sa, sb = sketches.sketch(a), sketches.sketch(b)
    assert sketches.resemblance(sa, sb) == pytest.approx(len(x & y) / len(x | y), abs=0.12)
    assert sketches.containment(sa, sb) == pytest.approx(len(x & y) / len(x), abs=0.2)
    assert sketches.distinct_count(sa) == pytest.approx(len(x), rel=0.25)
    assert sketches.distinct_count(sketches.sketch("a b c d e f")) == 2
    assert sketches.decode(sketches.encode(sa)).tolist() == sa.tolist()


def test_merged_parts_equal_the_whole():
    words = random_text(random.Random(2), 3000).split()
    parts = [sketches.sketch(" ".join(words[:1504])), sketches.sketch(" ".join(words[1500:]))]
    assert sketches.merge(*parts).tolist() == sketches.sketch(" ".join(words)).tolist()


def test_every_text_meets_its_successor(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(10**6), random_text(rng, rng.randrange(9))) for _ in range(500)]
    rows = sorted(dict(rows).items())

    def digests(pairs):
        for doc_id, text, following in pairs:
            yield doc_id, sha256(f"{text}|{following}".encode()).hexdigest()

    found = neighbours.with_successor(documents(spark, rows), digests, "doc_id long, digest string").collect()
    expected = {i: sha256(f"{t}|{rows[(k + 1) % len(rows)][1]}".encode()).hexdigest() for k, (i, t) in enumerate(rows)}
    assert {r.doc_id: r.digest for r in found} == expected and len(found) == len(rows)


def test_odd_rows(spark):
    prints = sketches.fingerprint(documents(spark, ODD, clashing=True)).collect()
    by_id = {r.doc_id: r.fingerprint for r in prints}
    assert len(prints) == len(ODD) and by_id[4] == by_id[5] and by_id[1] == by_id[2] == by_id[3]
    pairs = neighbours.with_successor(documents(spark, ODD), lambda p: ((i, n) for i, _, n in p), "doc_id long, next string")
    assert sorted((r.doc_id or 0) for r in pairs.collect()) == [0, 1, 2, 3, 4, 5, 5, 6, 7]
    assert neighbours.with_successor(spark.createDataFrame([], SCHEMA), lambda p: p, "a long, b string, c string").count() == 0


def test_edited_texts_and_likeness_follow_the_next_document(spark, tmp_path):
    rng = random.Random(8)
    rows = [(3 * i, random_text(rng, rng.choice((0, 3, 40, 200)))) for i in range(40)] + [(121, None), (122, "é漢😀x")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.edited_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, following, r = text or "", following or "", found[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        own, changed, after = map(sketches.sketch, (text, edited, following))
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (sketches.encode(own), sketches.encode(changed))
        assert (r.near_edited, r.near_next) == (sketches.resemblance(own, changed), sketches.resemblance(own, after))

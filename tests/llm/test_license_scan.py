"""Licence scans against plain searches of all places and all stretches."""

from __future__ import annotations

import random
import re

from taxiflow.llm import license_scan, queries
from tests.llm.rows import ODD, SCHEMA, documents

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _named(words: list[str]) -> list[tuple[int, str]]:
    return sorted(
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    )


def _quoted(words: list[str], notices, threshold: float) -> set[str]:
    labels = set()
    for label, text in notices:
        own, span = set(_words(text)), -(-5 * len(_words(text)) // 4)
        if any(len(own & set(words[i : i + span])) >= threshold * len(own) - 1e-9 for i in range(len(words))):
            labels.add(label)
    return labels


def test_every_quoted_stretch_is_found():
    rng = random.Random(3)
    notices = [(f"n{k}", " ".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 12)))) for k in range(6)]
    common = {w.encode(): rng.randrange(50) for w in "abcdefghijklmnop"}
    for threshold in (0.6, 0.8, 1.0):
        index = license_scan.NoticeIndex(notices, common, threshold)
        hits = 0
        for _ in range(800):
            words = rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(60))
            if rng.random() < 0.5:
                copied = rng.choice(notices)[1].split()
                rng.shuffle(copied)
                words[5:5] = copied
            found = {label for _, _, label, _ in index.quoted([w.encode() for w in words])}
            assert found == _quoted(words, notices, threshold)
            hits += len(found)
        assert hits > 50


def test_labels_and_places(spark, tmp_path):
    prose = "the people of the town said that this work is under a public form of general use and free to all "
    texts = {
        1: "Released under the MIT License. MIT-license, mit license", 2: prose * 40, 3: None, 4: "", 5: "cc by cc by CC_BY ccby",
        6: prose * 9 + license_scan.NOTICES[2][1].replace("restriction", "limit") + prose * 9, 7: "É GNU  General\nPublic License é",
        8: "Licensed under CC BY-NC 4.0.", 9: "gnu general public licenses mit  licensed",
    }
    documents(spark, list(texts.items())).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.license_labels(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts.items():
        r, words = found[doc_id], _words(text)
        places = _named(words)
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert r.labels == ",".join(sorted({label for _, label in places} | _quoted(words, license_scan.NOTICES, 0.8)))
        assert (r.score > 0) == bool(r.labels) and 0 <= r.score <= 1
    assert found[6].labels == "mit" and found[8].labels == "cc-by" and found[2].labels == ""


def test_odd_rows(spark):
    found = license_scan.scan(documents(spark, ODD, clashing=True)).collect()
    assert len(found) == len(ODD) and not any(r.named or r.quoted for r in found)
    assert license_scan.scan(spark.createDataFrame([], SCHEMA)).count() == 0

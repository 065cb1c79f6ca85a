"""Toxicity, language and personal data: held-out accuracy, plain patterns, odd rows."""

from __future__ import annotations

import random
import re
import zlib
from hashlib import sha256

import pytest

from taxiflow.llm import language, personal_data, queries, toxicity
from tests.llm.rows import ODD, SCHEMA, documents, random_text


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.1"


def test_toxicity_on_held_out_labels(spark, folder):
    scored = queries.toxicity_scores(spark, folder)
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL"), "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert len(toxic) > 20 and sum(toxic) / len(toxic) > 0.75
    assert sum(clean) / len(clean) < 0.02


def test_short_insults_are_found():
    # Made-up words stand for the insults.
    rng = random.Random(3)
    insults = ["grub", "oaf", "snivelling", "grubworm", "blockhead"]

    def text(*insult: str) -> str:
        return " ".join([random_text(rng, 20), *insult, random_text(rng, 20)])

    texts = [text() for _ in range(400)] + [text(*rng.sample(insults, 1 + i % 2)) for i in range(200)]
    model = toxicity.train(texts, [0] * 400 + [1] * 200)
    for insult in insults:
        assert all(model.score(text(insult)) >= 0.5 for _ in range(20)), insult
    assert not any(model.score(text()) >= 0.5 for _ in range(20))


def test_languages_of_held_out_documents(spark, folder):
    predicted = queries.document_languages(spark, folder)
    rows = predicted.join(spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL"), "doc_id")
    rows = rows.where("held_out AND length(text) > 40").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in rows)
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_more_languages_than_bits_in_a_word(spark):
    # Made-up languages, each with words of its own.
    rng = random.Random(8)
    words = {f"l{i}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(30)] for i in range(130)}
    rows = [(i, " ".join(rng.choices(own, k=40)), lang) for i, (lang, own) in enumerate(list(words.items()) * 2)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(texts)
    assert sorted(model.languages) == sorted(words)
    for lang, own in words.items():
        assert model.predict(" ".join(rng.choices(own, k=20)))[0] == lang


def test_models_on_odd_rows(spark):
    docs = documents(spark, ODD, clashing=True)
    labels = spark.createDataFrame([(4, 0), (6, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == len(ODD)
    known = language.learn_languages(docs.select("doc_id", "text", "lang"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, known).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[4][0] == "en"
    empty = spark.createDataFrame([], SCHEMA)
    assert language.identify(docs, language.learn_languages(empty.select("doc_id", "text", "lang"))).count() == len(ODD)
    assert toxicity.score_texts(empty, toxicity.learn_toxicity(empty, labels)).count() == 0


def _plain_spans(text: str) -> list[tuple]:
    """The base patterns as they stand, one kind after another."""
    def digits(s: str) -> str:
        return re.sub("[^0-9]", "", s)

    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]
    return [(kind, *m.span()) for kind, (p, good) in enumerate(patterns) for m in re.finditer(p, text) if good(m[0])]


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(6)
    bits = ["a", "b.", "@", "@x", ".com", "1", "23", "255", "256", ".", "-", " ", "+", "(", ")", "4111 1111 1111 1111", "é",
            "+49 30 1234567", "10.0.0.1", "٣", "_", "%"]  # made-up addresses and numbers
    for _ in range(6000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(25)))
        assert personal_data.base_spans(text) == _plain_spans(text), text


def test_unusual_forms_are_found_and_redacted(spark):
    # Made-up addresses and numbers.
    texts = ["write to jane (at) mail (dot) org today", "call (555) 010-2345 now", "card 4111.1111.1111.1111 ok",
             "from 1999-12-31 on, 12 of 345 pages", "mail a@b.co or 10.0.0.1"]
    docs = documents(spark, list(enumerate(texts)) + ODD[:1], clashing=True)
    found = {r.doc_id: r.text for r in personal_data.redacted(docs).where("doc_id <> 1 OR text IS NOT NULL").collect()}
    assert found[0] == "write to <email> today"
    assert found[1] == "call <phone> now"
    assert found[2] == "card <card> ok"
    assert found[3] == texts[3]
    assert found[4] == "mail <email> or <ip>"
    spans = personal_data.personal_spans(documents(spark, ODD, clashing=True)).collect()
    assert len(spans) == len(ODD) and not any(r.spans for r in spans)


def test_many_spans_in_one_text_never_overlap():
    # Made-up numbers.
    rng = random.Random(9)
    numbers = [f"(555) {rng.randrange(100, 1000)}-{rng.randrange(1000, 10000)}" for _ in range(3000)]
    base, spans = personal_data.find_spans("call " + ", phone ".join(numbers) + " or +49 30 1234567", personal_data.candidate_model())
    assert len(base) == 1 and len(spans) > 2900
    places = sorted((a, b) for _, a, b in spans)
    assert all(b <= c for (_, b), (c, _) in zip(places, places[1:], strict=False))


def test_counts_and_hash_of_base_spans(spark, tmp_path):
    # Made-up addresses and numbers.
    texts = {1: "a@b.co and 10.0.0.1, x@y.org", 2: "+49 30 1234567 é 4111 1111 1111 1111", 3: None, 4: ""}
    documents(spark, list(texts.items())).write.parquet(f"{tmp_path}/documents.parquet")
    for r in queries.personal_data(spark, str(tmp_path)).collect():
        spans = _plain_spans(texts[r.doc_id] or "")
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, *_ in spans) for kind in range(4)]
        listed = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))

"""Packing: ids equal the JSON tokenizer's, nothing lost or overlapping, few sequences."""

from __future__ import annotations

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from taxiflow.llm import packing, queries
from tests.llm.rows import ODD, SCHEMA, documents


def test_pieces_equal_the_json_tokenizer_and_fill_sequences(spark, data_root):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    texts = {r.doc_id: r.text or "" for r in table}
    found = queries.packed_sequences(spark, f"{data_root}/sf0.01").collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    total = 0
    for doc_id, own in pieces.items():
        ids = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2], "<u4")
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 1024)))
        assert all(r.length == 1024 for r in own[1:])
        at = 0
        for r in own:
            assert (r.start, r.ids_crc32) == (at, crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
        total += at
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(places) <= 1.01 * -(-total // 1024) + 1


def test_long_texts_in_parts_and_special_marks_give_the_same_ids(monkeypatch):
    monkeypatch.setattr(packing, "LONG_TEXT", 50)
    own = packing.load_tokenizer(queries.vocabulary())
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("a word  and\n two more 123 words " * 40, "x <|endoftext|> y", "漢字 é 😀 don't", "tail  \n ", "a" * 500):
        assert packing.token_ids(text, own, 2).tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]


def test_very_long_white_space(spark):
    own = packing.load_tokenizer(queries.vocabulary())
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    long = 1_200_000
    for text in ("a" + " " * long + "word", "\n" * long, "x" + " " * long + "<|endoftext|>" + "\t" * long + "5", "\xa0" * long + "."):
        assert packing.token_ids(text, own, 2).tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]
    packed = packing.pack(documents(spark, [(1, " " * long + "word"), (2, "word")]), queries.vocabulary())
    assert packed.groupBy("doc_id").sum("length").orderBy("doc_id").first()[1] == long + 1


def test_full_table_of_open_bins_closes_the_fullest():
    assert packing.best_fit([6, 5, 4, 4], 10, open_bins=1) == ([0, 1, 1, 2], [0, 0, 5, 0])
    assert packing.best_fit([6, 5, 4, 5], 10) == ([0, 1, 0, 1], [0, 0, 6, 5])


def test_odd_rows(spark):
    found = packing.pack(documents(spark, ODD, clashing=True), queries.vocabulary()).collect()
    assert sum(r.piece == 0 for r in found) == len(ODD)
    assert packing.pack(spark.createDataFrame([], SCHEMA), queries.vocabulary()).count() == 0

"""Token alignment against a plain walk over both tokenizers' ends."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from taxiflow.llm import alignment, queries
from tests.llm.rows import ODD, SCHEMA, documents

# Bytes and the characters that stand for them in byte-level vocabularies.
PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
OTHERS = [b for b in range(256) if b not in PLAIN]
BYTE_OF = {chr(b): b for b in PLAIN} | {chr(256 + i): b for i, b in enumerate(OTHERS)}


def _tokens(text: str | None, own: Tokenizer, pieces) -> list[list[tuple[int, bytes]]]:
    if not text:
        return [[], []]
    encoded = own.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(BYTE_OF[c] for c in own.id_to_token(i))) for i in encoded.ids]
    b = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    return [a, b] if all(b"".join(t for _, t in side) == whole for side in (a, b)) else [[], []]


def _groups(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> list[tuple[list[int], list[int]]]:
    groups, at, j, end_a, end_b = [], ([], []), 0, 0, 0
    for i, token in a:
        at[0].append(i)
        end_a += len(token)
        while end_b < end_a:
            at[1].append(b[j][0])
            end_b += len(b[j][1])
            j += 1
        if end_a == end_b:
            groups.append(at)
            at = ([], [])
    return groups


def test_every_shared_cut_is_found():
    rng = np.random.default_rng(1)
    for _ in range(400):
        size = int(rng.integers(1, 60))
        a, b = (np.unique(np.r_[rng.integers(1, size + 1, rng.integers(0, size + 1)), size]) for _ in range(2))
        assert alignment.shared_cuts(a, b, np.array([0, size])).tolist() == [0, *np.intersect1d(a, b).tolist()]


def test_equals_a_plain_walk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "TOGETHER", 500)
    rng = random.Random(2)
    bits = ["the ", "alignment", " of", " tokens", "\n\n", "  ", "é", "漢字", "😀", "123", "4567", ".", "<s>", "<|endoftext|>", "don't", "\t", "Xyzzy"]
    texts = {i: "".join(rng.choices(bits, k=rng.randrange(40))) for i in range(120)}
    texts |= {200: None, 201: "", 202: "a▁b", 203: " ", 204: texts[3], 205: "aaaaaaaaaaaaaaaaaaab" * 30, 206: "\x00"}
    documents(spark, list(texts.items())).write.parquet(f"{tmp_path}/documents.parquet")
    folder = os.environ["TOKENIZER_DIR"]
    own = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    own.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    sides = {i: _tokens(t, own, pieces) for i, t in texts.items()}
    groups = {i: _groups(*side) for i, side in sides.items()}
    links = {i: Counter((a, b) for ga, gb in own for a in ga for b in gb) for i, own in groups.items()}
    count = Counter(pair for found in links.values() for pair in found)
    best: dict[int, int] = {}
    for (a, _), n in count.items():
        best[a] = max(n, best.get(a, 0))
    found = {r.doc_id: r for r in queries.aligned_tokens(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts) and not links[202] and links[203]
    for i, r in found.items():
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups[i])
        assert (r.n_a, r.n_b, r.n_groups) == (*map(len, sides[i]), len(groups[i])), texts[i]
        assert r.n_links == sum(links[i].values())
        assert r.n_best == sum(n for pair, n in links[i].items() if count[pair] == best[pair[0]])
        assert r.count_sum == sum(n * count[pair] for pair, n in links[i].items())
        assert r.groups_sha256 == (sha256(text.encode()).hexdigest() if text else "")


def test_counts_beyond_the_broadcast_limit_and_odd_rows(spark, monkeypatch):
    paths = queries.vocabulary(), queries.vocabulary("piece_bpe_32k.model")
    docs = documents(spark, ODD, clashing=True)
    small = alignment.with_pair_counts(alignment.align(docs, *paths)).collect()
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 0)
    assert sorted(map(str, small)) == sorted(map(str, alignment.with_pair_counts(alignment.align(docs, *paths)).collect()))
    assert len(small) == len(ODD) and sum(r.n_a == 0 for r in small) == 2
    assert alignment.with_pair_counts(alignment.align(spark.createDataFrame([], SCHEMA), *paths)).count() == 0

"""Licence scans: phrases that name a licence, and blocks of text that quote a licence notice.

A notice is quoted where a stretch of words, a quarter longer than the notice,
holds most of its distinct words in any order.  Finding every such stretch is
a set-similarity join of overlapping blocks with the notices.  Words are
ordered by the number of documents that hold them, rarest first.  A block that
holds enough of a notice shares one of the notice's first words in that order
(prefix filter), is long enough (length filter), and has enough words left on
both sides from the first shared one on (positional filter); only such blocks
are searched word by word.  The notices are a short list and go to every task.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence, and its label.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
#: Usual opening words of licence notices, and their labels.
NOTICES = (
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
            " General Public License as published by the Free Software Foundation"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the"
               " License. You may obtain a copy of the License at"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files, to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
            " the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
)
#: Share of a notice's distinct words that a stretch must hold.
THRESHOLD = 0.8
#: Runs of ASCII letters and digits and of bytes beyond ASCII, after A-Z are lower-cased.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def named(words: list[bytes], phrases: Sequence[tuple[bytes, str]]) -> list[tuple[int, str]]:
    """(first word, label) of every place where the words of a phrase follow one another."""
    line, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases:
        at, start, counted = line.find(phrase), 0, 0
        while at >= 0:
            start += line.count(b" ", counted, at)
            counted = at
            found.append((start, label))
            at = line.find(phrase, at + 1)
    return sorted(found)


class NoticeIndex:
    """Notices in one order of words, found by their rarest words."""

    def __init__(self, notices: Sequence[tuple[str, str]], documents: dict[bytes, int], threshold: float):
        texts = [words_of(text) for _, text in notices]
        self.labels = [label for label, _ in notices]
        self.order = {w: i for i, w in enumerate(sorted({*sum(texts, [])}, key=lambda w: (documents.get(w, 0), w)))}
        self.sets = [sorted({self.order[w] for w in words}) for words in texts]
        self.needed = [ceil(threshold * len(s) - 1e-9) for s in self.sets]
        self.spans = [ceil(1.25 * len(words)) for words in texts]
        self.step = max(self.spans, default=1)
        self.prefixes: dict[int, list[tuple[int, int]]] = {}
        for notice, (own, needed) in enumerate(zip(self.sets, self.needed, strict=True)):
            for at, word in enumerate(own[: len(own) - needed + 1]):
                self.prefixes.setdefault(word, []).append((notice, at))

    def candidates(self, block: list[int]) -> set[int]:
        """Notices that a block, given by its rising word numbers, may hold enough of."""
        tried: set[int] = set()
        likely = set()
        for at, word in enumerate(block):
            for notice, place in self.prefixes.get(word, ()):
                if notice not in tried:
                    tried.add(notice)
                    if min(len(self.sets[notice]) - place, len(block) - at) >= self.needed[notice]:
                        likely.add(notice)
        return likely

    def stretches(self, places: list[tuple[int, int]], notice: int) -> Iterator[tuple[int, int, float]]:
        """(first word, number of words, share of the notice) of stretches among (place, word) that hold enough of it."""
        own, needed, span = set(self.sets[notice]), self.needed[notice], self.spans[notice]
        inside = [(i, w) for i, w in places if w in own]
        held: Counter[int] = Counter()
        left, first, last, most = 0, None, 0, 0
        for i, w in inside:
            held[w] += 1
            while i - inside[left][0] >= span:
                held[inside[left][1]] -= 1
                if not held[inside[left][1]]:
                    del held[inside[left][1]]
                left += 1
            if len(held) >= needed:
                if first is not None and inside[left][0] > last:
                    yield first, last - first + 1, most / len(own)
                    first, most = None, 0
                first = inside[left][0] if first is None else first
                last, most = i, max(most, len(held))
        if first is not None:
            yield first, last - first + 1, most / len(own)

    def quoted(self, words: list[bytes]) -> list[tuple[int, int, str, float]]:
        """(first word, number of words, label, share) of every stretch that quotes a notice."""
        order, step = self.order, self.step
        places = [(i, order[w]) for i, w in enumerate(words) if w in order]
        found: set[int] = set()
        at = [i for i, _ in places]
        for start in range(0, len(words), step):
            # Any stretch lies whole in one of these blocks, which overlap by half.
            a, b = bisect_left(at, start), bisect_left(at, start + 2 * step)
            if b - a >= min(self.needed, default=b + 1):
                found |= self.candidates(sorted({w for _, w in places[a:b]}))
        return sorted((i, n, self.labels[k], share) for k in found for i, n, share in self.stretches(places, k))


def documents_with(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """Number of rows of `docs` (text) that hold each of a short list of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(words.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


def scan(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """(doc_id, n_words, named, quoted) of every row of `docs` (doc_id, text).

    `named` lists (start, label) of each phrase, `quoted` (start, length,
    label, share) of each stretch that holds `threshold` of a notice's words;
    places are counted in words.  Null texts and texts without words have none.
    """
    index = NoticeIndex(notices, documents_with(docs, {w for _, text in notices for w in words_of(text)}), threshold)
    sought = [(b" " + b" ".join(words_of(phrase)) + b" ", label) for phrase, label in phrases]
    places = "named array<struct<start: long, label: string>>"
    blocks = "quoted array<struct<start: long, length: long, label: string, share: double>>"
    start, label = ("start", pa.int64()), ("label", pa.string())
    name_type = pa.list_(pa.struct([start, label]))
    quote_type = pa.list_(pa.struct([start, ("length", pa.int64()), label, ("share", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, quotes = [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                counts.append(len(words))
                names.append([{"start": i, "label": name} for i, name in named(words, sought)])
                quotes.append([{"start": i, "length": n, "label": name, "share": s} for i, n, name, s in index.quoted(words)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(names, name_type), pa.array(quotes, quote_type)],
                ["doc_id", "n_words", "named", "quoted"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, {places}, {blocks}")

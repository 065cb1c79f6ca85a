"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams.  The filters lie
bit-sliced: one slot holds a bit for every language, so the AND of an n-gram's
few slots is the bitmask of all languages that contain it.  A text's language
is the one with most n-grams, after each count is corrected for the false
positives of that language's filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Expected number of texts per language that the filters are learned from.
TRAINING_TEXTS = 4000
#: An n-gram enters a language's filter from this share of its n-grams on, so a filter holds at most the inverse.
MIN_SHARE = 2e-5
WIDTH = 5
SLOT_BITS = 20
#: Odd multipliers of the hash functions.
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: N-grams looked up at a time, whatever a text's length.
STEP = 1 << 18

#: A-Z to a-z, other ASCII characters but letters to a space; bytes of longer characters stay.
LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in bytes(range(256)).lower())


def ngrams(text: str | None) -> np.ndarray:
    """The text's byte n-grams as numbers, words separated by one space."""
    words = (text or "").encode().translate(LETTERS).split()
    if not words:
        return np.zeros(0, np.uint64)
    line = np.frombuffer(b" ".join([b"", *words, b""]).ljust(WIDTH), np.uint8).astype(np.uint64)
    value = np.zeros(len(line) - WIDTH + 1, np.uint64)
    for k in range(WIDTH):
        value = value << np.uint64(8) | line[k : k + len(value)]
    return value


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * np.uint64(h)) >> np.uint64(64 - SLOT_BITS) for h in HASHES]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the slots of their filters with a row for every 64 of them, and each filter's false positive rate."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageModel:
        """`grams` has each language's n-grams, the most common language first."""
        slots = np.zeros((-(-len(grams) // 64), 1 << SLOT_BITS), np.uint64)
        full = np.zeros(len(grams))
        for number, values in enumerate(grams.values()):
            row, bit = slots[number // 64], np.uint64(1 << number % 64)
            for at in _slots(values):
                row[at] |= bit
            full[number] = np.count_nonzero(row & bit) / len(row)
        return cls(list(grams), slots, full ** len(HASHES))

    def counts(self, text: str | None) -> tuple[np.ndarray, int]:
        """N-grams that each language contains, less the false positives expected, and all n-grams."""
        grams = ngrams(text)
        found = np.zeros(len(self.languages))
        for start in range(0, len(grams), STEP):
            places = _slots(grams[start : start + STEP])
            for first, row in zip(range(0, len(found), 64), self.slots, strict=True):
                a, b, c = (row[at] for at in places)
                masks, n = np.unique(a & b & c, return_counts=True)
                for bit in range(min(64, len(found) - first)):
                    found[first + bit] += n[masks >> np.uint64(bit) & np.uint64(1) == 1].sum()
        return np.maximum(0, (found - self.false_rate * len(grams)) / (1 - self.false_rate)), len(grams)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score): `und` with 0 for a text without letters.

        The score is the winner's share of its own and the runner-up's
        n-grams, so 0.5 is a tie; a text with none of the known n-grams gets
        the most common language with score 0.
        """
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return "und", 0.0
        found, _ = self.counts(text)
        best = int(found.argmax())
        rivals = np.sort(found)[-2:].sum()
        return self.languages[best], float(found[best] / rivals) if rivals else 0.0


def learn_languages(texts: DataFrame) -> LanguageModel:
    """Model from rows (doc_id, text, lang); rows without text or lang are left out.

    N-gram counts come from about TRAINING_TEXTS texts per language, picked by
    a hash of doc_id, and are summed by Spark; the driver gets at most
    1 / MIN_SHARE n-grams a language.
    """
    known = texts.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = known.groupBy("lang").agg(F.count("*").alias("texts")).orderBy(F.desc("texts"), "lang").collect()
    if not sizes:
        return LanguageModel.build({})
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, min(1.0, TRAINING_TEXTS / r.texts))])
    picked = known.where(F.expr("pmod(xxhash64(doc_id, 'languages'), 1000000) / 1e6") < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for lang in set(langs):
                grams = [ngrams(t.as_py()) for t, own in zip(batch.column(1), langs, strict=True) if own == lang]
                values, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array(values.view(np.int64)), pa.array(n)], ["lang", "gram", "n"]
                )

    counts = picked.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg((F.sum("n") * MIN_SHARE).alias("least"))
    frequent = counts.join(F.broadcast(totals), "lang").where("n >= least").select("lang", "gram").toArrow()
    langs, grams = frequent["lang"].combine_chunks().dictionary_encode(), frequent["gram"].to_numpy().view(np.uint64)
    codes, code = langs.indices.to_numpy(), {lang: i for i, lang in enumerate(langs.dictionary.to_pylist())}
    return LanguageModel.build({r.lang: grams[codes == code.get(r.lang, -1)] for r in sizes})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")

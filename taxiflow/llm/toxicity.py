"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary is trained on ordinary text by zstandard's trainer, one on
toxic text.  Toxic texts consist of ordinary words for the most part, which
the trainer would pick, so the second holds the word beginnings that tell them
from ordinary ones, the most telling last; beginnings cover inflected and
compounded words too.  Words too short for that enter whole, and are written
wider there and in the texts, as the compressor finds no match so short.  Every
window of a text is compressed with the ordinary dictionary alone and with the
toxic one added.
The bytes saved, taken over all windows, decide through a logistic curve
calibrated on the labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts used for training, at most, by label; longer texts than LONGEST characters are not among them.
TRAINING_TEXTS = {0: 4000, 1: 1500}
LONGEST = 20_000
#: Bytes from which on a window ends at the next space, so that no word is cut.
WINDOW = 36
LEVEL = 3
ORDINARY_BYTES, TOXIC_BYTES = 16384, 2048
#: Shortest and longest word beginning, in bytes; shorter words count whole, between their spaces.
BEGINNING = (5, 12)
#: Bytes that a short word of the toxic dictionary is written with.
WIDE = 8
#: A beginning is toxic text's own if it is so many times as frequent there, with so large a log-likelihood ratio.
CONTRAST, EVIDENCE = 4, 25
#: Uses of a beginning that count in one text; a long text weighs no more than a few short ones.
USES = 3

#: Savings in bytes whose share of the windows counts, and those whose number does.
SHARES, NUMBERS = (3, 5, 7), (2, 4, 6)
FEATURES = 4 + len(SHARES) + len(NUMBERS)

#: A-Z to a-z, other ASCII characters but letters to a space; bytes of longer characters stay.
LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in bytes(range(256)).lower())


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


def _line(words: list[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=shared, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _ordinary_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary's content, a blank one where there are too few samples to train it."""
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples, k=64, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b" " * 8


def _windows(line: bytes) -> Iterator[bytes]:
    at = 0
    while (end := line.find(b" ", at + WINDOW)) >= 0:
        yield line[at : end + 1]
        at = end
    if len(line) > at + 1 or not at:
        yield line[at:]


def _beginnings(words: list[bytes]) -> Counter[bytes]:
    short, long = BEGINNING
    uses = Counter(w[:n] for w in words for n in range(min(short, len(w)), min(long, len(w)) + 1))
    return Counter({w: min(n, USES) for w, n in uses.items()})


def telling_beginnings(lines: list[list[bytes]], labels: list[int]) -> list[bytes]:
    """Word beginnings and short words much more frequent in texts labelled 1, the most telling last.

    No beginning begins another; a short word stands beside the beginnings that start like it.
    """
    uses, texts = (Counter(), Counter()), Counter(labels)
    for words, label in zip(lines, labels, strict=True):
        uses[label].update(_beginnings(words))
    found = []
    for word, n in uses[1].items():
        other = uses[0][word]
        if n * texts[0] > CONTRAST * other * texts[1]:
            expected = (n + other) * texts[1] / len(labels)
            rest = other * np.log(other / (n + other - expected)) if other else 0
            found.append((n * np.log(n / expected) + rest, len(word), word))
    chosen: list[bytes] = []
    for evidence, size, word in sorted(found, reverse=True):
        if evidence < EVIDENCE:
            break
        rivals = [c for c in chosen if min(size, len(c)) >= BEGINNING[0]]
        if not any(word.startswith(c) or c.startswith(word) for c in rivals):
            chosen.append(word)
        if sum(map(len, chosen)) > TOXIC_BYTES:
            break
    return chosen[::-1]


def _toxic_dictionary(words: list[bytes]) -> bytes:
    """The last of the words that fit; blanks end it, as the compressor doesn't index the last bytes."""
    wide = [w.ljust(WIDE, b".") if len(w) < BEGINNING[0] else w for w in words]
    return (_line(wide) + b" " * 16)[-TOXIC_BYTES:]


@dataclass
class ToxicityModel:
    """Two dictionaries and the calibrated curve over what the second saves."""

    ordinary: bytes
    toxic: bytes
    mean: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    scale: np.ndarray = field(default_factory=lambda: np.ones(FEATURES))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES + 1))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("compressors", "wide")}

    def features(self, text: str | None) -> np.ndarray:
        """Largest saving, means of the largest three and of all, logs of SHARES, NUMBERS and the length."""
        if "compressors" not in self.__dict__:
            blank = b" " * len(self.toxic)  # keeps the ordinary part as far away in both
            self.compressors = _compressor(self.ordinary + blank), _compressor(self.ordinary + self.toxic)
            whole = self.toxic[self.toxic.find(b" ") :].split()  # the first word may be cut
            self.wide = {w.rstrip(b"."): w for w in whole if w.endswith(b".")}
        plain, aware = self.compressors
        line = _line([self.wide.get(w, w) for w in plain_words(text)])
        saved = np.array([
            len(plain.compress(part)) - len(aware.compress(part))
            for part in _windows(line)
        ])
        top = np.sort(saved)[-3:]
        shares = (np.log((saved >= b).mean() + 0.01) for b in SHARES)
        numbers = (np.log1p((saved >= b).sum()) for b in NUMBERS)
        return np.array([top[-1], top.mean(), saved.mean(), *shares, *numbers, np.log(len(saved))])

    def score(self, text: str | None) -> float:
        """Likelihood of the toxic label, 0 to 1; an empty text is scored like any other."""
        x = (self.features(text) - self.mean) / self.scale
        return float(1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30))))

    def calibrate(self, texts: list[str], labels: list[int]) -> None:
        """Fit the curve by ridge-penalized Newton steps."""
        x, y = np.array([self.features(t) for t in texts]), np.array(labels, float)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        x = np.c_[(x - self.mean) / self.scale, np.ones(len(x))]
        w = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w))
            w += np.linalg.solve(hessian, x.T @ (y - p) - w)
        self.weights = w


def train(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Model from labelled texts.  Without texts of both labels every score is the same, below 0.5."""
    lines = [plain_words(t) for t in texts]
    clean = [line[at : at + 128] for words, label in zip(lines, labels, strict=True) if not label for line in [_line(words)] for at in range(0, len(line), 128)]
    model = ToxicityModel(_ordinary_dictionary(clean), _toxic_dictionary(telling_beginnings(lines, labels)))
    if len(set(labels)) == 2:
        model.calibrate(texts, labels)
    else:
        model.weights[-1] = -30.0
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Model from `docs` (doc_id, text) whose `labels` (doc_id, toxic) are 0 or 1.

    The training texts are those with the smallest hashes of doc_id, up to
    TRAINING_TEXTS; their ids are picked before any text is read.
    """
    picked = [
        labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        for label, n in TRAINING_TEXTS.items()
    ]
    known = docs.select("doc_id", "text").where(F.length("text") <= LONGEST)
    rows = known.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").orderBy("doc_id").collect()
    return train([r.text for r in rows], [r.toxic for r in rows])


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of `docs` (text, ...) as struct `doc`, and `score`, for every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), scores], ["doc", "score"])

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    packed = packed.select("doc", "doc.text")
    schema = packed.select("doc").schema.add("score", "double")
    return packed.mapInArrow(run, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of `docs` that score below the threshold, unchanged."""
    return score_texts(docs, model).where(F.col("score") < threshold).select("doc.*")

"""Personal data in texts: base patterns, and candidates judged by boosted trees.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual
forms are found by patterns and always count.  Looser generators propose
further spans, which may overlap: addresses with spelled-out signs, numbers
with other separators.  Gradient-boosted trees score each proposal from its
format and context; a threshold calibrated for precision decides, and of
overlapping spans the likeliest stays.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # number of the kind, start, end

BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Proposals: an address with its signs spelled out, four numbers with odd dots, and runs of digits with any separators.
SPELLED = re.compile(r"[\w.%+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{1,63}){1,8}", re.I)
DOTTED = re.compile(r"(?<![\d.])\d{1,3}(?: ?(?:\.|[\[(]dot[\])]|,) ?\d{1,3}){3}(?![\d.])", re.I)
NUMBER = re.compile(r"(?<![\w.])[+(]?\d(?:[ ()./_‐-―-]{0,3}\d){6,24}(?!\w)")
CUES = re.compile(r"phone|tel|call|fax|mobile|mobil|card|visa|account|mail|contact|address|ip\b|server|host", re.I)
CONTEXT = 30


def digits_of(text: str) -> str:
    return "".join(c for c in text if c.isdecimal())


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2], sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and BEFORE_AT.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """Spans in the usual forms, by kind and start; each kind's matches are leftmost and don't overlap."""
    spans = [(0, a, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(found := digits_of(m[0])) <= 19 and luhn(found):
            spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return spans


def proposals(text: str) -> list[Span]:
    """Overlapping candidate spans of high recall; a number is proposed as a card and as a phone."""
    spans = [(0, *m.span()) for m in SPELLED.finditer(text)] if "at]" in text.lower() or "at)" in text.lower() else []
    spans += [(1, *m.span()) for m in DOTTED.finditer(text)]
    for m in NUMBER.finditer(text):
        n = len(digits_of(m[0]))
        spans += [(2, *m.span())] * (13 <= n <= 19) + [(3, *m.span())] * (7 <= n <= 15)
    return spans


def features(text: str, span: Span) -> list[float]:
    """Format of a span and its surroundings, as numbers."""
    kind, start, end = span
    inside, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    numbers = re.findall(r"\d+", inside)
    found = digits_of(inside)
    separators = re.findall(r"[^\w]+", inside)
    return [
        kind, len(found), len(numbers), max(map(len, numbers), default=0), min(map(len, numbers), default=0),
        max((int(n[:9]) for n in numbers), default=0) if kind == 1 else -1,
        luhn(found) if kind == 2 else -1, len(set(separators)), inside.startswith("+"), "(" in inside, "/" in inside,
        found[:1] == "0", found[:2] in ("19", "20"), len(set(found)), bool(CUES.search(before)),
        sum(c.isdecimal() for c in before + after), before[-1:].isalnum() or before[-1:] in "=#$\"'", inside.count("."),
    ]


@dataclass
class BoostedTrees:
    """Logistic gradient boosting with trees of depth two over binned features."""

    trees: list[tuple[int, float, int, float, int, float, tuple[float, ...]]]
    prior: float
    threshold: float = 0.5

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 60, rate: float = 0.3) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        model = cls([], float(np.log(share / (1 - share))))
        margin = np.full(len(y), model.prior)
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1])) for column in x.T]

        def gain(g: np.ndarray, h: np.ndarray) -> float:
            return g.sum() ** 2 / (h.sum() + 1)

        def split(rows: np.ndarray, g: np.ndarray, h: np.ndarray) -> tuple[int, float]:
            options = [
                (gain(g[rows & low], h[rows & low]) + gain(g[rows & ~low], h[rows & ~low]), f, float(c))
                for f, values in enumerate(cuts) for c in values for low in [x[:, f] <= c]
            ]
            return max(options)[1:]

        for _ in range(rounds):
            p = 1 / (1 + np.exp(-margin))
            g, h = y - p, p * (1 - p)
            everything = np.ones(len(y), bool)
            f, c = split(everything, g, h)
            low = x[:, f] <= c
            (f0, c0), (f1, c1) = split(low, g, h), split(~low, g, h)
            leaves = [low & (x[:, f0] <= c0), low & (x[:, f0] > c0), ~low & (x[:, f1] <= c1), ~low & (x[:, f1] > c1)]
            values = tuple(float(rate * g[leaf].sum() / (h[leaf].sum() + 1)) for leaf in leaves)
            for leaf, value in zip(leaves, values, strict=True):
                margin[leaf] += value
            model.trees.append((f, c, f0, c0, f1, c1, values))
        return model

    def score(self, x: list[float]) -> float:
        total = self.prior
        for f, c, f0, c0, f1, c1, values in self.trees:
            total += values[x[f0] > c0] if x[f] <= c else values[2 + (x[f1] > c1)]
        return 1 / (1 + np.exp(-total))

    def calibrate(self, x: np.ndarray, y: np.ndarray, precision: float = 0.99) -> None:
        """Set the lowest threshold that reaches the precision on these rows."""
        scores = np.array([self.score(row) for row in x.tolist()])
        order = np.argsort(-scores)
        exact = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
        good = np.flatnonzero(exact >= precision)
        self.threshold = max(0.5, float(scores[order][good[-1]])) if len(good) else 1.1


def _number(rng: random.Random, n: int) -> str:
    return "".join(rng.choice("0123456789") for _ in range(n))


def _card(rng: random.Random, valid: bool) -> str:
    stem = rng.choice("3456") + _number(rng, rng.choice((12, 14, 14, 14)))
    check = next(d for d in "0123456789" if luhn(stem + d))
    digits = stem + (check if valid else str((int(check) + rng.randint(1, 9)) % 10))
    sep = rng.choice(("", " ", "-", ".", "/", "_", "  "))
    return sep.join(digits[i : i + 4] for i in range(0, len(digits), 4))


def training_texts(rng: random.Random, n: int) -> Iterator[tuple[str, int, int]]:
    """Invented (span text, kind, label): personal data in unusual forms, and numbers that only look like it."""

    def word() -> str:
        return "".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 9)))

    for _ in range(n):
        at, dot = rng.choice((" [at] ", "(at)", " (at) ", "[at]")), rng.choice((".", " [dot] ", "(dot)", " (dot) "))
        yield f"{word()}{at}{word()}{dot}{rng.choice(('com', 'org', 'net', 'de', 'fr'))}", 0, 1
        yield f"{word()} (at) {rng.randint(1, 99)}.{rng.randint(10, 99)}", 0, 0
        octets = [str(rng.randint(0, 255)) for _ in range(4)]
        yield rng.choice(("[dot]", "(dot)", " . ", " [dot] ")).join(octets), 1, 1
        yield rng.choice((", ", ",")).join(str(rng.randint(0, 999)) for _ in range(4)), 1, 0
        yield ".".join([*octets[:3], str(rng.randint(256, 999))]), 1, 0
        yield _card(rng, True), 2, 1
        yield _card(rng, False), 2, 0
        sep = rng.choice((" ", "-", ".", "/"))
        area, middle, last = _number(rng, 3), _number(rng, 3), _number(rng, 4)
        yield rng.choice((f"({area}) {middle}-{last}", f"0{area}{sep}{middle}{sep}{last}", f"00{area[:2]} {middle} {last}",
                          f"{area}{sep}{middle}{sep}{last}")), 3, 1
        yield rng.choice((f"{rng.randint(1900, 2099)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", _number(rng, rng.randint(7, 15)),
                          f"{rng.randint(1900, 2020)}-{rng.randint(1900, 2030)}", f"{rng.randint(1, 99)} {middle} {area}")), 3, 0


@lru_cache(maxsize=1)
def candidate_model(examples: int = 400, seed: int = 7) -> BoostedTrees:
    """Trees trained on invented spans in plain contexts, and a threshold from spans they haven't seen."""
    rng = random.Random(seed)
    rows, labels = [], []
    for inside, kind, label in training_texts(rng, examples):
        cue = rng.choice(("call ", "phone: ", "card ", "mail ", "contact ", "host ")) if rng.random() < 0.3 + 0.3 * label else ""
        before = f"{rng.choice(('of the ', 'and in ', 'le de ', ''))}{cue}"
        text = f"{before}{inside}{rng.choice((' and then', '.', ' is', ''))}"
        rows.append(features(text, (kind, len(before), len(before) + len(inside))))
        labels.append(label)
    x, y = np.array(rows, float), np.array(labels, float)
    held = np.arange(len(y)) // 9 % 4 == 0
    model = BoostedTrees.fit(x[~held], y[~held])
    model.calibrate(x[held], y[held])
    return model


def find_spans(text: str | None, model: BoostedTrees) -> tuple[list[Span], list[Span]]:
    """(base spans, all spans), by kind and start; added spans overlap neither base spans nor one another."""
    text = text or ""
    base = base_spans(text)
    # Taken stretches don't overlap, so a proposal can only meet the one before its end.
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted((a, b) for _, a, b in base):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    judged = sorted((-model.score(features(text, span)), span) for span in proposals(text))
    added: list[Span] = []
    for score, span in judged:
        if -score < model.threshold:
            break
        _, start, end = span
        at = bisect_left(starts, end)
        if not at or ends[at - 1] <= start:
            starts.insert(at, start)
            ends.insert(at, end)
            added.append(span)
    return base, sorted(base + added)


def redact(text: str | None, model: BoostedTrees) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text:
        return text
    parts, done = [], 0
    for start, end, kind in sorted((a, b, kind) for kind, a, b in find_spans(text, model)[1]):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for every row of `docs` (doc_id, text): arrays of (kind, start, end) in code points."""
    model = docs.sparkSession.sparkContext.broadcast(candidate_model())
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def named(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[kind], "start": a, "end": b} for kind, a, b in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(t.as_py(), model.value) for t in batch.column(1)]
            columns = [pa.array([named(f[i]) for f in found], span) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "base", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind: string, start: long, end: long>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, base {spans}, spans {spans}")


def redacted(docs: DataFrame) -> DataFrame:
    """`docs` with personal data in `text` replaced by its kind; other columns and null texts stay."""
    model = docs.sparkSession.sparkContext.broadcast(candidate_model())
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([redact(t.as_py(), model.value) for t in batch.column(at)], pa.string())
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)

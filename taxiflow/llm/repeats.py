"""Removing long byte strings that occur more than once in a corpus.

Every string of the minimum length has an anchor, the leftmost of its short
strings with the smallest hash, so equal strings share an anchor.  Runs of
starts with one anchor are compared by hash: anchors seen once hold nothing
repeated, and runs whose whole text recurs are repeated throughout.  What is
left are runs that share an anchor but differ around it.  Their texts, one of
each, are searched by a Burrows-Wheeler transform: breadth-first backward
extension of intervals yields common prefixes by increasing length and stops
at the minimum length, which all places it hasn't reached exceed.

A common passage in many different contexts would gather in one task there.
Such anchors are replaced by longer ones, in the end by the whole strings,
whose recurrence is a count.  No text is left out in either way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.staging import staged

#: Bytes of an anchor, as shares of the minimum length: the first for all texts, the others where an anchor is too common.
ANCHORS = (0.4, 0.8, 0.95, 1.0)
#: Different runs that may share an anchor in one search.
TOGETHER = 256
#: Bytes that one transform holds, unless a single anchor's runs have more.
TRANSFORM = 1 << 18
#: Bytes of a text that are looked at together.
PART = 1 << 19
MULTIPLIER = 0x9E3779B97F4A7C15 | 1

_powers = np.concatenate(([np.uint64(1)], np.full(PART + 1024, np.uint64(MULTIPLIER)))).cumprod(dtype=np.uint64)
_inverses = np.concatenate(
    ([np.uint64(1)], np.full(PART + 1024, np.uint64(pow(MULTIPLIER, -1, 1 << 64))))
).cumprod(dtype=np.uint64)


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of each string of `gram` bytes, from prefix sums of a polynomial modulo 2**64."""
    sums = np.concatenate(([np.uint64(0)], (data.astype(np.uint64) + np.uint64(1)) * _powers[: len(data)])).cumsum(dtype=np.uint64)
    value = (sums[gram:] - sums[:-gram]) * _inverses[: len(data) - gram + 1]
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value ^ value >> np.uint64(32)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours, from running minima inside blocks of that width."""
    n = len(values) - width + 1
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(values.dtype).max).reshape(-1, width)
    rising = np.minimum.accumulate(blocks, axis=1).ravel()
    falling = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(falling[:n], rising[width - 1 : width - 1 + n])


def runs(text: bytes, length: int, gram: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor hash, first, last) of the runs of starts whose strings of `length` bytes have one anchor.

    A string's anchor is its leftmost GRAM bytes of smallest hash, so equal
    strings have equal anchors wherever they are.
    """
    width = length - gram + 1
    for at in range(0, max(0, len(text) - length + 1), PART):
        data = np.frombuffer(text[at : at + PART + length - 1], np.uint8)
        hashes = _gram_hashes(data, gram)
        place = np.uint64((1 << 20) - 1)
        anchors = (_sliding_minimum(hashes & ~place | np.arange(len(hashes), dtype=np.uint64), width) & place).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        last = np.r_[first[1:], len(anchors)] - 1
        yield hashes[anchors[first]], first + at, last + at


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling; only suffixes that still tie are sorted again."""
    n = len(symbols)
    base = int(symbols.max()) + 2
    three = np.r_[symbols + 1, 0, 0]
    key, order = np.divmod(np.sort(((three[:-2] * base + three[1:-1]) * base + three[2:]) * n + np.arange(n)), n)
    rank, step, tied = np.zeros(n + 1, np.int64), 3, np.arange(n)  # tied: places in the order
    new = np.r_[True, key[1:] != key[:-1]]
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    while True:
        # A rank is the first place of its suffixes, so a group keeps its places while it is split.
        alone = np.r_[new, True]
        tied = tied[~(alone[:-1] & alone[1:])]
        if not len(tied):
            return order
        suffixes = order[tied]
        key = np.sort((rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + step, n)]) * n + suffixes)
        key, suffixes = np.divmod(key, n)
        new = np.r_[True, key[1:] != key[:-1]]
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(new, tied, 0)) + 1
        step *= 2


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, which starts begin a string of `length` bytes that starts elsewhere in the pieces too."""
    # A separator of its own ends each piece, so that no common prefix crosses it.
    symbols = np.concatenate([np.r_[np.frombuffer(p, np.uint8).astype(np.int64) + len(pieces), i] for i, p in enumerate(pieces)])
    n = len(symbols)
    suffixes = _suffix_array(symbols)
    before = symbols[suffixes - 1]
    back = np.empty(n, np.int64)  # where the suffix one symbol longer stands
    back[np.sort(before * n + np.arange(n)) % n] = np.arange(n)
    changes = np.r_[0, np.cumsum(before[1:] != before[:-1])]
    reached = np.zeros(n + 1, bool)  # the common prefix with the suffix before is shorter than `length`
    reached[[0, n]] = True
    first, last = np.array([0]), np.array([n - 1])
    for _ in range(length):
        # Suffixes after one and the same symbol have one extension, other intervals one for each symbol before them.
        wide = changes[first] < changes[last]
        alike = back[first[~wide]], back[last[~wide]]
        first, widths = first[wide], (last - first + 1)[wide]
        owner = np.repeat(np.arange(len(first)), widths)
        places = np.arange(len(owner)) - np.repeat(np.cumsum(widths) - widths - first, widths)
        kinds, places = np.divmod(np.sort((owner * (256 + len(pieces)) + before[places]) * n + places), n)
        starts = np.flatnonzero(np.r_[True, kinds[1:] != kinds[:-1]]) if len(kinds) else kinds
        first = back[places[starts]]
        last = np.r_[first + np.diff(np.r_[starts, len(kinds)]) - 1, alike[1]]
        first = np.r_[first, alike[0]]
        new = ~reached[last + 1]
        first, last = first[new], last[new]
        reached[last + 1] = True
        if not len(first):
            break
    common = np.empty(n, bool)
    common[suffixes] = ~reached[:-1] | ~reached[1:]
    ends = np.cumsum([len(p) + 1 for p in pieces])
    return [common[end - len(p) - 1 : end - 1] for p, end in zip(pieces, ends, strict=True)]


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return edges[::2], edges[1::2] - 1


def _anchored_runs(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """(id, anchor, content, first, last) of all runs of `texts` (id, data)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data in enumerate(batch.column(1)):
                text = data.as_py()
                for anchor, first, last in runs(text, length, gram):
                    digests = (xxhash.xxh3_64_intdigest(text[a : b + length]) for a, b in zip(first.tolist(), last.tolist(), strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(batch.column(0)[row].as_py(), len(first))), pa.array(anchor.view(np.int64)),
                         pa.array(np.fromiter(digests, np.uint64, len(first)).view(np.int64)), pa.array(first), pa.array(last)],
                        ["id", "anchor", "content", "first", "last"],
                    )

    return texts.mapInArrow(run, "id long, anchor long, content long, first long, last long")


def _search(pieces: DataFrame, length: int) -> DataFrame:
    """(id, first, last): repeated starts in `pieces` (anchor, id, lone, piece); only lone pieces are reported."""

    def found(group: list[tuple[int, bool, bytes]]) -> pa.RecordBatch:
        rows = []
        for (piece_id, lone, _), flags in zip(group, repeated_starts([g[2] for g in group], length), strict=True):
            if lone:
                rows += [(piece_id, a, b) for a, b in zip(*(side.tolist() for side in _stretches(flags)), strict=True)]
        return pa.RecordBatch.from_arrays(
            list(map(pa.array, np.array(rows, np.int64).reshape(-1, 3).T)), ["id", "first", "last"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, at = [], 0, None
        for batch in batches:
            for anchor, *piece in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if anchor != at and held >= TRANSFORM:
                    yield found(group)
                    group, held = [], 0
                at = anchor
                group.append(tuple(piece))
                held += len(piece[-1])
        if group:
            yield found(group)

    sorted_pieces = pieces.select("anchor", "id", "lone", "piece").repartition("anchor").sortWithinPartitions("anchor")
    return sorted_pieces.mapInArrow(run, "id long, first long, last long")


def repeated_ranges(texts: DataFrame, length: int, anchors: tuple[float, ...] = ANCHORS) -> DataFrame:
    """(id, first, last): ranges of starts whose strings of `length` bytes start elsewhere in `texts` (id, data) too."""
    runs_of = staged(_anchored_runs(texts, length, round(anchors[0] * length)), "runs")
    # Staged, so that the join reads two plain tables and can split an anchor that most runs share.
    common = staged(
        runs_of.groupBy("anchor")
        .agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
        .where("n > 1")
        .select("anchor", "mixed"),
        "common",
    )
    shared = staged(runs_of.join(common, "anchor"), "shared")
    alike = shared.where("NOT mixed").select("id", "first", "last")
    if len(anchors) == 1:
        return alike
    kinds = shared.where("mixed").groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "first", "last")).alias("run")
    )
    kinds = staged(kinds.selectExpr("anchor", "content", "n = 1 AS lone", "run.*"), "kinds")
    crowded = kinds.groupBy("anchor").agg((F.count("*") > TOGETHER).alias("crowded"))
    # Identical rows have one id; distinct keeps one piece for all of them.
    pieces = staged(
        kinds.join(crowded, "anchor").join(texts, "id").select(
            F.col("id").alias("text"), "anchor", F.xxhash64("anchor", "content").alias("id"), "lone", "crowded",
            F.expr(f"substring(data, cast(first AS int) + 1, cast(last - first AS int) + {length})").alias("piece"),
        ).distinct().drop("text"),
        "pieces",
    )
    parts = _search(pieces.where("NOT crowded"), length)
    if not pieces.where("crowded").isEmpty():
        rest = pieces.where("crowded").select("id", F.col("piece").alias("data"))
        parts = parts.unionByName(repeated_ranges(rest, length, anchors[1:]))
    whole = kinds.where("NOT lone").selectExpr("xxhash64(anchor, content) AS piece", "0L AS a", "last - first AS b")
    lone = kinds.where("lone").selectExpr("xxhash64(anchor, content) AS piece")
    parts = parts.selectExpr("id AS piece", "first AS a", "last AS b").join(lone, "piece").unionByName(whole)
    placed = shared.where("mixed").selectExpr("id", "first", "xxhash64(anchor, content) AS piece").join(parts, "piece")
    return alike.unionByName(placed.selectExpr("id", "first + a AS first", "first + b AS last"))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, data, kept, n_spans) of every row of `docs` (doc_id, text), as UTF-8 bytes.

    `kept` lacks each byte covered by a string of `length` bytes that also
    starts anywhere else in the table, the same document included.  Null texts
    are empty; repeated rows remove one another if they are long enough.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    rows = rows.withColumn("id", F.xxhash64("doc_id", "data"))
    ranges = repeated_ranges(rows.where(F.length("data") >= length).select("id", "data"), length)
    # Both ends in one number, since sets of numbers are much faster than sets of structs.
    spans = ranges.groupBy("id").agg(F.collect_set(F.expr("shiftleft(first, 32) | last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for data, spans in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                change = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    ends = spans.values.to_numpy()
                    np.add.at(change, ends >> 32, 1)
                    np.add.at(change, (ends & (1 << 32) - 1) + length, -1)
                gone = change.cumsum()[:-1] > 0
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
                counts.append(len(_stretches(gone)[0]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(kept, pa.binary()), pa.array(counts, pa.int64())],
                ["doc_id", "data", "kept", "n_spans"],
            )

    joined = rows.join(spans, "id", "left").select("doc_id", "data", "spans")
    return joined.mapInArrow(cut, f"doc_id {kind}, data binary, kept binary, n_spans long")

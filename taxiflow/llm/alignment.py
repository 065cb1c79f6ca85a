"""Aligning the tokens of two tokenizers by the bytes that they cover.

Both tokenizers cut a text into tokens that end at byte offsets; where tokens
of both end, the text falls into groups.  A common end near the middle of a
text is located by bisection, and both halves are searched in the same way,
until a stretch has no common end inside and is a group.  All stretches of one
depth, over many texts, are searched together with array operations.

Tokens of one group are linked.  How many documents link a pair of ids is
counted over the whole corpus and brought back to every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.llm.packing import load_tokenizer
from taxiflow.llm.staging import staged

#: Bytes of text whose tokens are aligned together, unless one text has more.
TOGETHER = 1 << 20
#: Counts of id pairs are broadcast up to this many pairs (some 30 bytes each).
BROADCAST_PAIRS = 1_000_000

Encoder = Callable[[list[str]], list[list[int]]]


@lru_cache(maxsize=2)
def byte_encoder(ranks_file: str) -> tuple[Encoder, list[bytes]]:
    """Ids that byte-level BPE gives a space and the text, and the bytes of every id."""
    tokenizer = load_tokenizer(ranks_file)
    table = [b""] * tokenizer.n_vocab
    for token in tokenizer.token_byte_values():
        table[tokenizer.encode_single_token(token)] = token
    return lambda texts: [tokenizer.ids(" " + text, marks=False) for text in texts], table


@lru_cache(maxsize=2)
def piece_encoder(model_file: str) -> tuple[Encoder, list[bytes]]:
    """Ids that a SentencePiece model, which puts a space first itself, gives texts, and the bytes of every id."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def piece(i: int) -> bytes:
        text = model.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if model.is_byte(i) else text.replace("▁", " ").encode()

    return lambda texts: model.encode(texts, num_threads=1), [piece(i) for i in range(model.vocab_size())]


def shared_cuts(a: np.ndarray, b: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """All values that the rising arrays `a` and `b` share, given some: 0, and the last of both.

    Each stretch between known cuts is split at the common end nearest after
    its middle, else at the nearest before it; stretches without one are done.
    """
    a, b = np.r_[0, a], np.r_[0, b]
    low, high = cuts[:-1], cuts[1:]
    known = [cuts]
    while True:
        first, last = np.searchsorted(a, low, "right"), np.searchsorted(a, high)
        inside = first < last
        low, high, middle = low[inside], high[inside], a[(first + last)[inside] // 2]
        if not len(low):
            return np.sort(np.concatenate(known))
        at, moving = middle.copy(), np.arange(len(middle))
        while len(moving):  # upwards, each side in turn to the other's next end
            other = b[np.searchsorted(b, at[moving])]
            nearest = a[np.searchsorted(a, other)]
            at[moving] = nearest
            moving = moving[(nearest != other) & (nearest < high[moving])]
        moving = np.flatnonzero(at >= high)
        at[moving] = middle[moving]
        while len(moving):  # downwards
            other = b[np.searchsorted(b, at[moving], "right") - 1]
            nearest = a[np.searchsorted(a, other, "right") - 1]
            at[moving] = nearest
            moving = moving[(nearest != other) & (nearest > low[moving])]
        split = at > low
        low, at, high = low[split], at[split], high[split]
        known.append(at)
        # Both halves side by side: bisections of rising values stay near one another.
        low, high = np.c_[low, at].ravel(), np.c_[at, high].ravel()


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, id, number) of the distinct ids of every group, in order."""
    key, times = np.unique(group << 24 | ids, return_counts=True)
    return key >> 24, key & (1 << 24) - 1, times


def link_pairs(groups: list[np.ndarray], ids: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """(group, a, b, links): the links of every pair of distinct ids in every group."""
    (group_a, a, times_a), (group_b, b, times_b) = (_counted(g, i) for g, i in zip(groups, ids, strict=True))
    first, last = np.searchsorted(group_b, group_a), np.searchsorted(group_b, group_a, "right")
    mine = np.repeat(np.arange(len(a)), last - first)
    theirs = np.arange(len(mine)) - np.repeat(np.cumsum(last - first) - last, last - first)
    return group_a[mine], a[mine], b[theirs], times_a[mine] * times_b[theirs]


def _group_texts(starts: np.ndarray, groups: list[np.ndarray], ids: list[np.ndarray], owner: np.ndarray) -> list[str]:
    """Groups as `a1,a2|b1;a3|b2,b3`, one string for the tokens of each document."""
    group, side = np.concatenate(groups), np.repeat([0, 1], [len(g) for g in groups])
    order = np.argsort(group * 2 + side, kind="stable")
    group, side, tokens = group[order], side[order], np.concatenate(ids)[order]
    documents = owner[group]
    # After a token: a comma inside a side, a bar between sides, a semicolon between groups, nothing at the end.
    same = np.r_[group[1:] == group[:-1], False]
    after = np.where(same, np.where(np.r_[side[1:] == side[:-1], False], 0, 1), 2)
    after[np.r_[documents[1:] != documents[:-1], True]] = 3
    texts = pc.binary_join_element_wise(pa.array(tokens).cast(pa.string()), pa.array([",", "|", ";", ""]).take(pa.array(after)), "")
    offsets = np.searchsorted(documents, starts).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, texts), "").to_pylist()


def align_texts(texts: list[str | None], encoders: list[tuple[Encoder, list[bytes]]]) -> Iterator[tuple]:
    """(tokens of A, tokens of B, groups, links, groups as text, id pairs, links of each) for every text.

    A text that is null or empty, or whose tokens of either side don't make up
    a space and the text, has no tokens.
    """
    full = [i for i, text in enumerate(texts) if text]
    encoded = [encode([texts[i] for i in full]) for encode, _ in encoders]
    kept, sizes = [], []
    for k, i in enumerate(full):
        data = b" " + texts[i].encode()
        if all(b"".join([table[t] for t in tokens[k]]) == data for tokens, (_, table) in zip(encoded, encoders, strict=True)):
            kept.append(k)
            sizes.append(len(data))
    rows: list[tuple] = [(0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(texts)
    if kept:
        lengths = [np.fromiter(map(len, table), np.int64, len(table)) for _, table in encoders]
        ids = [np.fromiter(chain.from_iterable(tokens[k] for k in kept), np.int64) for tokens in encoded]
        ends = [own[i].cumsum() for own, i in zip(lengths, ids, strict=True)]
        borders = np.array([0, *accumulate(sizes)])
        cuts = shared_cuts(*ends, borders)
        owner = np.searchsorted(borders, cuts[1:]) - 1  # document of each group
        groups = [np.searchsorted(cuts, e) - 1 for e in ends]
        group, a, b, links = link_pairs(groups, ids)
        key = owner[group] << 48 | a << 24 | b
        key, place = np.unique(key, return_inverse=True)
        times = np.bincount(place, links, len(key)).astype(np.int64)
        pairs, numbers = key & (1 << 48) - 1, np.arange(len(kept) + 1)
        at = np.searchsorted(key >> 48, numbers)
        totals = [np.diff(np.searchsorted(owner[g], numbers)) for g in groups]
        n_groups = np.diff(np.searchsorted(owner, numbers))
        written = _group_texts(numbers, groups, ids, owner)
        for j, k in enumerate(kept):
            own = slice(at[j], at[j + 1])
            rows[full[k]] = (
                int(totals[0][j]), int(totals[1][j]), int(n_groups[j]), int(times[own].sum()), written[j], pairs[own], times[own],
            )
    yield from rows


def align(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Groups and linked id pairs of every row of `docs` (doc_id, text).

    Returns doc_id, n_a, n_b, n_groups, n_links, groups (as text), pairs and
    times: the distinct linked pairs, each as A id * 2**24 + B id, and how many
    links they have.
    """
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = [byte_encoder(ranks_file), piece_encoder(model_file)]
        for batch in batches:
            texts = batch.column(1).to_pylist()
            start = 0
            while start < len(texts):
                end, held = start, 0
                while end < len(texts) and held < TOGETHER:
                    held += len(texts[end] or "")
                    end += 1
                *counts, groups, pairs, times = zip(*align_texts(texts[start:end], encoders), strict=True)
                offsets = np.r_[0, np.cumsum([len(p) for p in pairs])].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], *(pa.array(c, pa.int64()) for c in counts), pa.array(groups, pa.string()),
                     *(pa.ListArray.from_arrays(offsets, np.concatenate(v)) for v in (pairs, times))],
                    names,
                )
                start = end

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in names[1:5])
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, {counts}, groups string, pairs array<long>, times array<long>"
    )


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """`aligned` (pairs, times and others) with n_best and count_sum in their place.

    A pair counts as often as rows hold it.  `n_best` is the number of links
    whose pair has the highest count of its A id, ties included; `count_sum`
    sums the counts of all links.
    """
    table = staged(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    own = Window.partitionBy("a")
    counts = staged(
        table.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
        .withColumn("a", F.expr("shiftright(pair, 24)"))
        .select("pair", "n", (F.col("n") == F.max("n").over(own)).alias("best")),
        "pair-counts",
    )
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = (
        table.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
        .join(counts, "pair")
        .groupBy("row")
        .agg(F.expr("sum(CASE WHEN best THEN times ELSE 0 END)").alias("n_best"), F.expr("sum(n * times)").alias("count_sum"))
    )
    joined = table.drop("pairs", "times").join(sums, "row", "left").drop("row")
    return joined.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_best", "count_sum")})

"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints are 64 bits over word shingles.  Documents with equal
fingerprints meet in one aggregate first, so groups of copies cost one row.
Two fingerprints that differ in at most r bits agree on at least c - r of any
c blocks of bits; each combination of c - r blocks is a shard key, and only
keys with several fingerprints go on.  A shard is dealt in blocks of bounded
size.  Each block's BK-tree (children keyed by their Hamming distance to the
parent) is searched with the fingerprints of every block of the shard, along
the edges within the radius.  A block pair yields a spanning forest of its
links, never all its pairs, and connected components join the forests.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.components import connected_components
from taxiflow.llm.staging import staged

SEED = 42
#: Shingles are hashed and counted in steps of so many, whatever a text's length.
STEP = 1 << 15
#: Fingerprints in one BK-tree.
TREE_SIZE = 512
#: Expected number of unrelated fingerprints that share a shard key.
CHANCE_PER_KEY = 2


def shingle_hashes(text: str | None, width: int) -> Iterator[np.ndarray]:
    """XXH64 values of a text's word shingles, in arrays of at most STEP.

    A-Z are lower-cased; words are runs without ASCII white space.  A text of
    fewer than `width` words has one shingle, all its words; one without
    words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), STEP):
        a, b = starts[at : at + STEP].tolist(), ends[at : at + STEP].tolist()
        yield np.fromiter((digest(joined[i:j], SEED) for i, j in zip(a, b, strict=True)), np.uint64, len(a))


def simhash(text: str | None, width: int = 4) -> int:
    """Unsigned 64-bit fingerprint: a bit is set if it is in over half the shingle hashes."""
    total, ones = 0, np.zeros(64, np.int64)
    for hashes in shingle_hashes(text, width):
        total += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row; null texts count as empty, which gives 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), width) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _shard_keys(count: int, radius: int) -> list[int]:
    """Bit masks such that two fingerprints within the radius agree on one of them at least."""
    for blocks in range(radius + 1, 65):
        bits = 64 * (blocks - radius) // blocks
        if count / 2**bits <= CHANCE_PER_KEY or comb(blocks + 1, radius) > 500:
            break
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [sum(kept) for kept in combinations(masks, blocks - radius)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _links(tree: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """(position in tree, positions of the queries within the radius), by descending a BK-tree.

    The first fingerprint of a set is its node; the others hang below it by
    their distance, so a subtree is built when the search first enters it.
    """
    todo = [(np.arange(len(tree)), np.arange(len(queries)))]
    while todo:
        nodes, asking = todo.pop()
        parent = tree[nodes[0]]
        away = np.bitwise_count(queries[asking] ^ parent).astype(np.int64)
        near = asking[away <= radius]
        if len(near):
            yield int(nodes[0]), near
        below = nodes[1:]
        edge = np.bitwise_count(tree[below] ^ parent)
        for distance in np.unique(edge).tolist():
            follow = asking[np.abs(away - distance) <= radius]
            if len(follow):
                todo.append((below[edge == distance], follow))


def _forest(tree: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges (fingerprint, smallest linked fingerprint) that connect what the block pair links."""
    values = np.concatenate([tree, queries])
    root = np.arange(len(values))
    for node, near in _links(tree, queries, radius):
        met = np.unique(root[np.append(near + len(tree), node)])
        if len(met) > 1:
            root[np.isin(root, met)] = met[0]
    moved = root != np.arange(len(values))
    return values[moved], values[root[moved]]


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) whose components are those of all links between the distinct `prints` (fingerprint)."""
    masks = [_signed(m) for m in _shard_keys(prints.count(), radius)]
    keys = ", ".join(f"named_struct('mask', {i}, 'bits', fingerprint & {m}L)" if m != -(2**63) else
                     f"named_struct('mask', {i}, 'bits', fingerprint & (-9223372036854775807L - 1L))"
                     for i, m in enumerate(masks))
    keyed = prints.select("fingerprint", F.expr(f"inline(array({keys}))"))
    shared = keyed.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1")
    blocks = staged(
        keyed.join(shared, ["mask", "bits"])
        .groupBy("mask", "bits", F.expr(f"pmod(xxhash64(fingerprint), ceil(n / {TREE_SIZE}))").alias("part"))
        .agg(F.collect_list("fingerprint").alias("tree")),
        "blocks",
    )
    asking = blocks.selectExpr("mask", "bits", "part AS asking", "tree AS queries")
    pairs = blocks.join(asking, ["mask", "bits"]).where("part <= asking").select("tree", "queries")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                _forest(*(side.values.to_numpy(zero_copy_only=False).view(np.uint64) for side in pair), radius)
                for pair in zip(*batch.columns, strict=True)
            ]
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs` (doc_id, text).

    `component_id` is the smallest doc_id reachable over fingerprints that
    differ in at most `radius` bits, the document's own included.  Empty and
    null texts have fingerprint 0 and link like any other.
    """
    prints = staged(fingerprints(docs, width), "fingerprints")
    firsts = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct")
    roots = connected_components(linked_fingerprints(firsts.select("fingerprint"), radius))
    rooted = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").selectExpr(
        "fingerprint", "first_doc", "coalesce(component, fingerprint) AS root"
    )
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """The rows of `docs` whose doc_id names their near-duplicate group, with all columns.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    gone = near_duplicates(docs, width, radius).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*[docs[f"`{c}`"] for c in docs.columns])

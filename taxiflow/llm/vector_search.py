"""Exact top-k search by inner product over M-trees.

Every vector belongs to the nearest of some pivots, and each pivot has a
covering radius.  A query first searches the vectors of its own pivot, then
only those of pivots whose radius leaves room for a better score than its k-th
best so far.

The vectors of a pivot are dealt into shards of bounded size, each searched by
one M-tree: pages of metric nodes with covering radii and distances to their
parent.  An added coordinate gives all vectors of a shard one length, so the
largest inner products are the smallest distances.  A search takes the page
with the least possible distance first, skips nodes that the triangle
inequality rules out from the stored distances alone, and ends when no page can
improve the k-th best.  Scores are integers, compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.llm.staging import staged

PAGE = 512
#: Sums of whole numbers below this are exact in doubles, and much faster.
EXACT = 1 << 52
#: Pivots at most; their vectors go to every task.
PIVOTS = 1_024
#: Vectors that pivots are chosen from, for each pivot.
PIVOT_CHOICE = 8
SHARD_VECTORS = 16_384
#: Queries that visit a shard together.
BLOCK_QUERIES = 8_192


@dataclass
class Page:
    """Entries of one node: rows and points of the shard's vectors, distances to the parent, radii and pages below."""

    rows: np.ndarray
    points: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray | None = None
    below: list[Page] | None = None


class MTree:
    """Tree over the distinct vectors of a shard; equal vectors keep their `most` smallest ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, most: int):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)]
        starts = np.flatnonzero(new)
        self.ids = [ids[a : min(b, a + most)] for a, b in zip(starts, np.r_[starts[1:], len(ids)], strict=True)]
        self.vectors = vectors[starts]
        lengths = (self.vectors.astype(float) ** 2).sum(axis=1)
        self.reach = lengths.max()
        self.points = np.c_[self.vectors, np.sqrt(self.reach - lengths)]
        if self.reach < EXACT:
            self.vectors = self.vectors.astype(float)
        self.root = self._page(np.arange(len(starts)), self.points[0])

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[rows] - point) ** 2).sum(axis=1))

    def _page(self, rows: np.ndarray, parent: np.ndarray) -> Page:
        if len(rows) <= PAGE:
            return Page(rows, self.vectors[rows], self._distances(rows, parent))
        pivots = rows[np.linspace(0, len(rows) - 1, min(PAGE, -(-len(rows) // (PAGE // 2)))).astype(int)]
        at, to = self.points[rows], self.points[pivots]
        owner = ((to**2).sum(axis=1) - 2 * at @ to.T).argmin(axis=1)
        owner[np.searchsorted(rows, pivots)] = np.arange(len(pivots))
        groups = [rows[owner == i] for i in range(len(pivots))]
        radii = np.array([self._distances(g, self.points[p]).max() for g, p in zip(groups, pivots, strict=True)])
        below = [self._page(g, self.points[p]) for g, p in zip(groups, pivots, strict=True)]
        return Page(pivots, self.points[pivots], self._distances(pivots, parent), radii, below)

    def search(self, query_id: int, query: np.ndarray, k: int, floor: float = -np.inf) -> list[tuple[int, int]]:
        """The k best (-score, id) but the query's own, ties to the smaller id; those below `floor` may be missing."""
        point = np.r_[query.astype(float), 0.0]
        square = float(point @ point) + self.reach
        exact = float(point @ point) * self.reach < EXACT**2
        slack = 1e-6 * (1 + square**0.5)
        best: list[tuple[int, int]] = []
        most = max(0.0, square - 2 * floor) ** 0.5 + slack
        limit, tick = most, 0
        todo = [(0.0, tick, self.root, float(self._distances(np.array([0]), point)[0]))]
        while todo:
            least, _, page, away = heappop(todo)
            if least > limit:
                break
            if page.below is None:
                near = np.abs(away - page.to_parent) <= limit
                rows, points = (page.rows, page.points) if near.all() else (page.rows[near], page.points[near])
                scores = points @ point[:-1] if exact else points.astype(np.int64) @ query
                if len(best) == k:
                    rows, scores = rows[scores >= -best[-1][0]], scores[scores >= -best[-1][0]]
                if len(rows) > 2 * k:
                    enough = scores >= np.partition(scores, -k - 1)[-k - 1]  # one may be the query itself
                    rows, scores = rows[enough], scores[enough]
                found = [(-int(s), int(i)) for r, s in zip(rows, scores, strict=True) for i in self.ids[r] if i != query_id]
                best = sorted(best + found)[:k]
                if len(best) == k:
                    limit = min(most, max(0.0, square + 2 * best[-1][0]) ** 0.5 + slack)
                continue
            near = np.flatnonzero(np.abs(away - page.to_parent) - page.radii <= limit)
            distances = self._distances(page.rows[near], point)
            for i, distance in zip(near.tolist(), distances.tolist(), strict=True):
                bound = max(0.0, distance - page.radii[i])
                if bound <= limit:
                    tick += 1
                    heappush(todo, (bound, tick, page.below[i], distance))
        return best


def _choose_pivots(vectors: DataFrame, most: int) -> np.ndarray:
    """Up to `most` distinct vectors far from one another, out of a sample of `PIVOT_CHOICE` times as many."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_CHOICE * most).collect()
    points = np.array([row["vector"] for row in sample], float)
    chosen, away = [], np.full(len(points), np.inf)
    while len(chosen) < most and away.max(initial=0) > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


def _with_pivot(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """`vectors` (vec_id, vector) with the number of the nearest pivot and the distance to it."""
    half = (pivots**2).sum(axis=1) / 2

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = np.stack(batch["vector"]).astype(float)
                pivot = (points @ pivots.T - half).argmax(axis=1)
                away = np.sqrt(((points - pivots[pivot]) ** 2).sum(axis=1))
                yield batch.assign(pivot=pivot.astype("int32"), away=away)

    return vectors.select("vec_id", "vector").mapInPandas(run, "vec_id long, vector array<long>, pivot int, away double")


def _with_targets(asking: DataFrame, pivots: np.ndarray, radii: np.ndarray) -> DataFrame:
    """`asking` (vec_id, vector, pivot, floor) with the other pivots that may have vectors scoring `floor` or more.

    No vector within r of a pivot p scores above q.p + |q| r for a query q.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = np.stack(batch["vector"]).astype(float)
                lengths = np.sqrt((points**2).sum(axis=1))[:, None]
                slack = 1e-6 * (1 + lengths * (radii + np.sqrt((pivots**2).sum(axis=1))))
                open_ = points @ pivots.T + lengths * radii + slack >= batch["floor"].to_numpy()[:, None]
                open_[np.arange(len(batch)), batch["pivot"]] = False
                yield batch[["vec_id", "vector", "floor"]].assign(targets=[np.flatnonzero(row) for row in open_])

    return asking.select("vec_id", "vector", "pivot", "floor").mapInPandas(
        run, "vec_id long, vector array<long>, floor double, targets array<int>"
    )


def _by_pivot(values: np.ndarray) -> Column:
    """The value of the row's pivot."""
    return F.expr(f"get(array({', '.join(map(str, values.tolist()))}), pivot)")


def _search(placed: DataFrame, sizes: np.ndarray, asking: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score): the best of every shard of a pivot for each row of `asking` (vec_id, vector, floor, pivot)."""
    visits = np.zeros(len(sizes), int)
    for row in asking.groupBy("pivot").count().collect():
        visits[row["pivot"]] = row["count"]
    shards, blocks = -(-sizes // SHARD_VECTORS), -(-visits // BLOCK_QUERIES)
    trees = placed.withColumn("blocks", _by_pivot(blocks)).where("blocks > 0").select(
        "vec_id", "vector", "pivot", F.pmod(F.xxhash64("vec_id"), _by_pivot(shards)).alias("shard"),
        F.expr("explode(sequence(1, blocks))").alias("block"),
    )
    asking = asking.withColumns({"shards": _by_pivot(shards), "blocks": _by_pivot(blocks)}).select(
        "vec_id", "vector", "floor", "pivot", F.expr("explode(sequence(0L, shards - 1L))").alias("shard"),
        F.expr("cast(pmod(xxhash64(vec_id), blocks) + 1 AS int)").alias("block"),
    )

    def run(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(shard) and len(queries):
            tree = MTree(shard["vec_id"].to_numpy(), np.stack(shard["vector"]), k + 1)
            for query_id, vector, floor in zip(queries["vec_id"], queries["vector"], queries["floor"], strict=True):
                rows += [(query_id, i, -s) for s, i in tree.search(query_id, np.asarray(vector), k, floor)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["pivot", "shard", "block"]
    return trees.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(run, "query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the largest inner product for each query.

    Both inputs have (vec_id, vector) with vectors of whole numbers (long) of
    one length and without nulls.  Ties go to the smaller vec_id; vectors with
    the query's own vec_id are left out.  A query has fewer rows if there are
    fewer vectors.
    """
    most = min(PIVOTS, -(-vectors.count() // SHARD_VECTORS))
    if not most:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = _choose_pivots(vectors, most)
    placed = _with_pivot(vectors, pivots)
    sizes, radii = np.zeros(len(pivots), int), np.zeros(len(pivots))
    for row in placed.groupBy("pivot").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect():
        sizes[row["pivot"]], radii[row["pivot"]] = row["n"], row["radius"]

    own = _with_pivot(queries, pivots).withColumn("floor", F.lit(float("-inf")))
    first = _ranked(_search(placed, sizes, own, k), k)
    if len(pivots) == 1:
        return first
    first = staged(first, "nearest")
    floors = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    asking = own.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("least", "floor"))
    others = _with_targets(asking, pivots, radii).select("vec_id", "vector", "floor", F.explode("targets").alias("pivot"))
    return _ranked(first.drop("rank").unionByName(_search(placed, sizes, others, k)), k)


def whole_vectors(table: DataFrame, column: str, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with every component x as floor(scale * x).

    Rows whose vector is null or empty, or holds a null or non-finite
    component, are left out.
    """
    usable = f"""size({column}) > 0 AND forall({column}, x -> x IS NOT NULL AND NOT isnan(x)
                 AND abs(x) < double('infinity'))"""
    return table.where(usable).selectExpr(
        "vec_id", f"transform({column}, x -> cast(floor({scale} * cast(x AS double)) AS bigint)) AS vector"
    )

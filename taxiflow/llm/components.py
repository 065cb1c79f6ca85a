"""Connected components of an edge table, as joins and aggregates.

Each round hangs every node and its larger neighbours on the smallest
neighbour (large star), then every node's smaller neighbours on the smallest
of them (small star).  The table ends as stars around each component's
smallest node after a logarithmic number of rounds.  Minima are aggregated on
the map side and the joins have one row per node on one side, so a hub with a
large share of all edges neither gathers in a task nor multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.staging import Staged


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.selectExpr("parent as node", "node as parent"))
    low = both.groupBy("node").agg(F.min("parent").alias("low"))
    low = low.selectExpr("node as parent", "least(node, low) as low")
    return edges.join(low, "parent").selectExpr("node", "low as parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("node").agg(F.min("parent").alias("low"))
    moved = edges.join(low, "node").where("parent <> low").selectExpr("parent as node", "low as parent")
    return moved.unionByName(low.selectExpr("node", "low as parent")).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, component) per node that is not its component's smallest.

    `edges` has two columns of one ordered type, `a` and `b`, in any
    direction; repeated edges, loops and edges with a null end change nothing.
    Nodes missing from the result are components of their own, or the
    smallest node, which names the component.
    """
    pairs = edges.where("a <> b").selectExpr("greatest(a, b) as node", "least(a, b) as parent").distinct()
    current = Staged(pairs, "edges")
    before = _signature(current.df)
    while before[0]:
        large = Staged(_large_star(current.df), "edges")
        small = Staged(_small_star(large.df), "edges")
        large.drop()
        current.drop()
        current, after = small, _signature(small.df)
        if after == before:
            break
        before = after
    return current.df.selectExpr("node", "parent as component")

"""Exact 1-based ranks of entities by a count, computed across many tasks.

`row_number()` over a window without a partition (or with a few huge ones,
such as one business day) sorts every row in one task.  Here rows are numbered
inside blocks of one count and a fixed range of ids, and the small table of
block sizes gives each block its offset.  Blocks follow from the values alone,
so nothing is stored and a recomputed task gives the same ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ids that one block spans, hence the most rows that one task numbers at a time.
IDS_PER_BLOCK = 100_000


def with_rank(df: DataFrame, count: str, unique_id: str, name: str, within: Sequence[str] = ()) -> DataFrame:
    """`df` plus `name`: the rank by `count` descending, ties by `unique_id`, NULLs last, in each `within` group.

    `unique_id` is a whole number, unique in its group.
    """
    blocked = df.withColumn("_block", F.floor(F.col(unique_id) / F.lit(IDS_PER_BLOCK)))
    keys = [*within, count, "_block"]
    order = [F.col(count).desc_nulls_last(), F.col("_block").asc_nulls_last()]
    before = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy(*keys).orderBy(F.col(unique_id).asc_nulls_last())
    placed = blocked.withColumn("_place", F.row_number().over(inside))
    joined = placed.join(offsets, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    return joined.select(*df.columns, (F.col("_offset") + F.col("_place")).cast("long").alias(name))

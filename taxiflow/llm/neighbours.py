"""Documents side by side with their successor in ascending order of doc_id.

The ids alone give range borders, which are ids of documents themselves.
Each text then moves once, to its range; the first of a range also goes to
the end of the range before.  A task streams through sorted ranges and never
holds more than a batch and one text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges for each shuffle partition; several even out how they are dealt.
RANGES_PER_PARTITION = 8


def range_borders(docs: DataFrame, ranges: int) -> list[int]:
    """Rising doc_ids that start about equal ranges, the smallest doc_id first."""
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    ids = docs.where("doc_id IS NOT NULL").select("doc_id")
    least, found = ids.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 10_000)).first()
    if least is None:
        return []
    # Approximate percentiles pass through doubles; only borders that exist count.
    held = ids.where(F.col("doc_id").isin(sorted({least, *found}))).distinct().collect()
    return sorted(r.doc_id for r in held)


def with_successor(
    docs: DataFrame, compute: Callable[[Iterator[tuple[int | None, str, str | None]]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Rows that `compute` makes of (doc_id, text, next text) for all rows of `docs` (doc_id, text).

    The last document's successor is the first.  Null texts are empty.  Rows
    with equal doc_id follow one another by text.  Rows without doc_id have no
    place in the order: their next text is None.  `compute` gets the rows of
    several ranges in turn and yields one tuple of `schema` for each.
    """
    spark = docs.sparkSession
    borders = np.array(range_borders(docs, RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    last = len(borders) - 1

    @F.pandas_udf("array<struct<range: int, extra: int>>")
    def places(ids: pd.Series) -> pd.Series:
        def of(doc_id: int | None) -> list[dict]:
            if doc_id is None or doc_id != doc_id:
                return [{"range": -1, "extra": 0}]
            at = int(np.searchsorted(borders, doc_id, "right")) - 1
            own = {"range": at, "extra": 0}
            return [own, {"range": at - 1 if at else last, "extra": 1}] if borders[at] == doc_id else [own]

        return ids.astype(object).map(of)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str | None]]:
        waiting = None  # (range, doc_id, text) whose successor comes next
        for batch in batches:
            for at, extra, doc_id, text in zip(*(column for column in batch.columns), strict=True):
                at, extra, doc_id, text = at.as_py(), extra.as_py(), doc_id.as_py(), text.as_py() or ""
                if waiting and waiting[0] == at:
                    yield waiting[1], waiting[2], text
                waiting = None
                if at < 0:
                    yield doc_id, text, None
                elif not extra:
                    waiting = at, doc_id, text

    fields = spark.createDataFrame([], schema).schema
    arrow = pa.schema([pa.field(f.name, _arrow_type(f.dataType.typeName())) for f in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in compute(pairs(batches)):
            rows.append(row)
            if len(rows) == 1000:
                yield _batch(rows, arrow)
                rows = []
        if rows:
            yield _batch(rows, arrow)

    placed = docs.select("doc_id", "text", F.explode(places("doc_id")).alias("place"))
    ordered = placed.select("place.range", "place.extra", "doc_id", "text").repartition("range")
    return ordered.sortWithinPartitions("range", "extra", "doc_id", "text").mapInArrow(run, schema)


def _arrow_type(name: str) -> pa.DataType:
    return {"long": pa.int64(), "integer": pa.int32(), "double": pa.float64(), "string": pa.string()}[name]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, f.type) for values, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
    )

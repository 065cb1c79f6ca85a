"""Reading and writing warehouse tables, previews and check reports.

A warehouse is one root folder with a sub-folder per table.  Writes always
replace the whole table (overwrite), so a rerun -- also after a run that
stopped half way -- leaves exactly the rows of the last run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Spark's setting for how many files a task may keep open when it writes into folders (0: one, after a sort by folder), and our number.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 16


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_layer(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Parquet scan of one warehouse table."""
    return spark.read.parquet(table_path(root, table))


@contextmanager
def folders_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Within it, a task that writes into folders keeps a file open in each instead of sorting its rows by folder.

    The sort holds all rows of the task and spills what doesn't fit, while
    open files hold them encoded, which takes a fraction of that.  Rows for
    further folders than `OPEN_FILES` are sorted as before.  A number that the
    session sets itself is kept.
    """
    before = spark.conf.get(OPEN_FILES_SETTING)
    if int(before) == 0:
        spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    codec: str = "snappy",
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str | Column] = (),
) -> str:
    """Overwrite one table as Parquet; returns its path.

    `partition_by` lays the table out in folders (daily file or business
    date), which later scans prune.  `sort_within` orders rows inside each
    output file, without a global sort.
    """
    path = table_path(root, name)
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite").option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def export_preview(df: DataFrame, order: Sequence[Column], path: str, n: int = 20) -> int:
    """First `n` rows in the stored order, written as one CSV with a header.

    The order is a top-n (`orderBy().limit()` plans a bounded
    TakeOrderedAndProject), so only n rows per partition ever reach the final
    task.  Returns the number of rows written.
    """
    written = Observation()
    preview = df.orderBy(*order).limit(n).observe(written, F.count(F.lit(1)).alias("rows"))
    preview.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return written.get["rows"]


def export_report(checks: DataFrame, path: str) -> str:
    """Save check results as JSON lines (one object per check row)."""
    checks.coalesce(1).write.mode("overwrite").json(path)
    return path

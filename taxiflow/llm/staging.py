"""Intermediate tables in the folder that all executors share.

Iterative operators and operators that read an expensive result twice write
it once and read it back.  That cuts the lineage, so a lost executor costs the
running stage only, and it fixes results that a recomputation could change.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`.

    A local session without one gets a new temporary folder, since driver and
    executors are then one process; on a cluster the setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


class Staged:
    """A written table: `df` reads it, `drop()` removes its files."""

    def __init__(self, df: DataFrame, name: str):
        self._spark = df.sparkSession
        self._path = f"{shared_folder(self._spark)}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(self._path)
        self.df = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        jvm = self._spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """`df`, computed once and read back from the shared folder."""
    return Staged(df, name).df

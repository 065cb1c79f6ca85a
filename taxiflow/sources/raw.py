"""Reading the nested raw trip delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxiflow.schemas import RAW_TRIP_SCHEMA

# The parallel arrays of a record by family, and all columns but the geometry
# texts, of which most measures need only the number.
GPS_ARRAYS = ("lon", "lat", "tms")
MATCHED_ARRAYS = ("roads", "time", "frac")
ROUTE_ARRAYS = ("route", "route_heading")
GEOMETRY_COUNT = "route_geom_count"
WITHOUT_GEOMETRIES = (*GPS_ARRAYS, *MATCHED_ARRAYS, *ROUTE_ARRAYS, GEOMETRY_COUNT)
ALL_ARRAYS = (*GPS_ARRAYS, *MATCHED_ARRAYS, *ROUTE_ARRAYS, "route_geom")

# Daily file names look like trips_YYMMDD.<extension>; the six digits are the
# business date (two-digit years are 20YY).
FILE_DATE_PATTERN = r"(?:^|/)trips_(\d{6})\.[^/]+$"


def business_date_of_file(source_file: str | Column) -> Column:
    """Business date from a daily file name; a name without it fails the job."""
    name = F.col(source_file) if isinstance(source_file, str) else source_file
    digits = F.regexp_extract(name, FILE_DATE_PATTERN, 1)
    return F.when(digits != "", F.to_date(digits, "yyMMdd")).otherwise(
        F.raise_error(F.concat(F.lit("daily file name without trips_YYMMDD: "), F.coalesce(name, F.lit("NULL"))))
    )


def trip_id_of(source_file: str | Column, trip_index: str | Column) -> Column:
    sf = F.col(source_file) if isinstance(source_file, str) else source_file
    ti = F.col(trip_index) if isinstance(trip_index, str) else trip_index
    return F.concat(sf, F.lit(":"), ti.cast("string"))


def read_trip_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a directory (or file) of daily raw trip files with the declared schema.

    Fails when the input holds no files.  When the files do not carry a
    `source_file` column the file name itself is used.
    """
    reader = spark.read.format(fmt).schema(RAW_TRIP_SCHEMA)
    df = reader.load(path)
    if not df.inputFiles():
        raise FileNotFoundError(f"no raw trip files under {path}")
    if fmt != "parquet":
        df = df.withColumn("source_file", F.coalesce(F.col("source_file"), F.col("_metadata.file_name")))
    return df


def with_trip_identity(raw: DataFrame, arrays: Sequence[str] = ALL_ARRAYS) -> DataFrame:
    """Drop whole-record repeats and add `trip_id` and `stat_date`.

    A record delivered twice has the same (source_file, trip_index) and the
    same content, so a distinct over any of its columns keeps one row per
    trip.  Only the wanted `arrays` are read and shuffled; `route_geom_count`
    is the number of geometry texts, counted where they are read.  Records
    are hash-partitioned by `trip_id` first: copies meet in one task, the
    distinct needs no exchange of its own, and later per-trip windows,
    aggregates and joins reuse this one shuffle.
    """
    counted = F.expr("size(array_compact(coalesce(route_geom, CAST(array() AS ARRAY<STRING>))))")
    wanted = [counted.alias(c) if c == GEOMETRY_COUNT else F.col(c) for c in arrays]
    with_id = raw.select(
        "source_file", "trip_index", trip_id_of("source_file", "trip_index").alias("trip_id"), "devid", *wanted
    )
    return with_id.repartition("trip_id").distinct().select(
        "source_file", "trip_index", "trip_id", business_date_of_file("source_file").alias("stat_date"), "devid", *arrays
    )


def read_raw_trips(spark: SparkSession, path: str, fmt: str = "parquet", arrays: Sequence[str] = ALL_ARRAYS) -> DataFrame:
    """All daily raw trip records, one row per distinct trip, with identifiers and the wanted arrays."""
    return with_trip_identity(read_trip_table(spark, path, fmt), arrays)


def cap_trips_per_file(raw: DataFrame, n: int) -> DataFrame:
    """Smoke-test subset: the `n` smallest `trip_index` values of each file.

    Whole-record repeats count once.  The per-file ranking runs on the narrow
    (source_file, trip_index) keys: Spark's window group limit keeps at most
    `n` rows per file in each partition before the per-file exchange, so a
    large file never lands whole in one task.  The kept keys (at most n per
    file) then select the full records with a semi join, and only those few
    records are deduplicated.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    cols = list(raw.columns)
    keys = raw.select("source_file", "trip_index").distinct()
    w = Window.partitionBy("source_file").orderBy("trip_index")
    kept = keys.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
    return raw.join(kept, ["source_file", "trip_index"], "left_semi").select(*cols).distinct()

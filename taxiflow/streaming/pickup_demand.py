"""Pickup demand per map cell and hour, kept up to date while JSON trip records arrive.

Of several lines for one trip the lowest line_id counts, in whatever order
they come, so the stream keeps one small row for every trip as its state.
Each micro-batch stores the trips that it changed and then the demand of
their days again.  Both are overwritten if a batch is repeated after a stop,
so no line is lost or counted twice.  However late a line is, it counts; the
state therefore grows with the number of trips (use the RocksDB state store
where it exceeds the executors' memory).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.config import DEFAULT_CONFIG, WarehouseConfig
from taxiflow.operators.clean import normalize_raw
from taxiflow.operators.services import cell_id
from taxiflow.operators.trips import trip_rows
from taxiflow.sources.json_records import parse_json_trip_records
from taxiflow.sources.raw import trip_id_of

LINES = "line_id long, source_file string, record string"
_START = ("line_id", "biz_hour", "grid_id", "devid")
_STARTS = "trip_id string, line_id long, biz_hour int, grid_id string, devid long, stat_date date, batch long"


def trip_starts(parsed: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """(trip_id, line_id, stat_date, biz_hour, grid_id, devid) of each good line, computed on the line alone."""
    # The line travels beside the trip's name through the steps shared with the warehouse.
    named = parsed.where("_parsed_ok").withColumn("trip_id", F.struct(trip_id_of("source_file", "trip_index").alias("trip"), "line_id"))
    rows = trip_rows(normalize_raw(named.select("trip_id", "source_file", "devid", "lon", "lat", "tms", "time")), cfg)
    return rows.select(
        F.col("trip_id.trip").alias("trip_id"), "trip_id.line_id", "stat_date", F.col("biz_start_hour").alias("biz_hour"),
        cell_id("pickup_lon", "pickup_lat", cfg).alias("grid_id"), "devid",
    )


def _first_lines(starts: DataFrame) -> DataFrame:
    return starts.groupBy("stat_date", "trip_id").agg(F.min_by(F.struct(*_START), "line_id").alias("start")).select(
        "stat_date", "trip_id", "start.*"
    )


def _store(spark: SparkSession, root: str, changed: DataFrame, batch: int) -> None:
    """Keep the trips that a batch changed, and count the demand of their days anew."""

    def replace(table: DataFrame, name: str, *parts: str) -> None:
        table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(f"{root}/{name}")

    replace(changed.withColumn("batch", F.lit(batch)), "starts", "stat_date", "batch")
    starts = spark.read.schema(_STARTS).parquet(f"{root}/starts")
    days = [r.stat_date for r in starts.where(F.col("batch") == batch).select("stat_date").distinct().collect()]
    # Trips without a pickup position keep their rows, so a day never loses its last one.
    demand = _first_lines(starts.where(F.col("stat_date").isin(days))).groupBy("stat_date", "biz_hour", "grid_id").agg(
        F.count("*").alias("pickup_trip_cnt"), F.count_distinct("devid").alias("vehicle_cnt")
    )
    replace(demand, "demand", "stat_date")


def follow(lines: DataFrame, root: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> None:
    """Work through what has arrived on the stream `lines` (line_id, source_file, record), and stop.

    Called again with the same `root`, it goes on with what came since.  Bad
    lines are kept in `root`/quarantine.
    """
    spark = lines.sparkSession
    parsed = parse_json_trip_records(lines)
    queries = [
        _first_lines(trip_starts(parsed, cfg)).writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch: _store(spark, root, changed, batch))
        .option("checkpointLocation", f"{root}/checkpoints/demand").trigger(availableNow=True).start(),
        parsed.where("NOT _parsed_ok").select("line_id", "source_file", "record").writeStream.format("parquet")
        .option("path", f"{root}/quarantine").option("checkpointLocation", f"{root}/checkpoints/quarantine")
        .trigger(availableNow=True).start(),
    ]
    for query in queries:
        query.awaitTermination()


def pickup_demand(spark: SparkSession, root: str) -> DataFrame:
    """(stat_date, biz_hour, grid_id, pickup_trip_cnt, vehicle_cnt) as of the last batch."""
    schema = "biz_hour int, grid_id string, pickup_trip_cnt long, vehicle_cnt long, stat_date date"
    return spark.read.schema(schema).parquet(f"{root}/demand").where("grid_id IS NOT NULL").select(
        "stat_date", "biz_hour", "grid_id", "pickup_trip_cnt", "vehicle_cnt"
    )

"""Bringing a late delivery into a warehouse that already stands.

A record of a trip that the warehouse holds replaces it, others are added.
Only the delivered records are cleaned and measured.  Tables of trips are
rewritten for the daily files or days that the delivery touches; of the
profiles, the vehicles, roads and cells of changed trips are computed anew.
Marts read profiles only and are rebuilt.

A load first writes everything that changes beside the warehouse and logs it
as ready, then replaces the tables' parts, and logs it as done.  A load that
stopped before it was ready has changed nothing; one that stopped later is
carried out to its end before the next load begins.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.config import DEFAULT_CONFIG, WarehouseConfig
from taxiflow.operators import profiles, trips
from taxiflow.operators.clean import CLEAN_TABLES, with_trip_reasons
from taxiflow.operators.marts import MART_NAMES
from taxiflow.operators.profiles import PROFILE_TABLES
from taxiflow.plans import layers
from taxiflow.plans.warehouse import TripRowChain, TripWarehouse
from taxiflow.sources.layers import folders_side_by_side, read_layer, table_path, write_table
from taxiflow.sources.raw import business_date_of_file

#: Column by which each table is laid out in folders; the other tables are replaced whole.
PARTS = {name: "source_file" for name in CLEAN_TABLES} | {
    name: "stat_date"
    for name in ("trip_profile", "_stage/road_passes", "_stage/grid_events", "vehicle_day_profile", "road_day_profile",
                 "time_slot_profile", "region_grid_profile")
}
LAYERS = {"clean": CLEAN_TABLES, "profile": PROFILE_TABLES, "mart": tuple(f"ads_{name}" for name in MART_NAMES)}
_LOG = "_loads/log"
_LOG_COLUMNS = "build string, load string, state string, table_name string, row_count long"


def _having(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of `df` whose values in the columns of `keys` are among its rows (or, as `left_anti`, are not); NULLs are equal."""
    named = keys.select(*[F.col(c).alias(f"_{c}") for c in keys.columns])
    return df.join(named, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys.columns], how)


def _all(step: Callable, items: Iterable) -> list:
    """`step` of every item, as concurrent Spark jobs; a failure is raised when all have ended."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        return [f.result() for f in [pool.submit(step, item) for item in items]]


class _Load:
    """One delivery on its way into the warehouse at `root`."""

    def __init__(self, spark: SparkSession, root: str, name: str, cfg: WarehouseConfig):
        self.spark, self.root, self.name, self.cfg = spark, root, name, cfg
        self.folder = f"{root}/_loads/{name}"

    def log(self, state: str, counts: DataFrame) -> None:
        build = self.live(layers.BUILD).first()[0]
        rows = counts.select(F.lit(build).alias("build"), F.lit(self.name).alias("load"), F.lit(state).alias("state"), "table_name", "row_count")
        rows.coalesce(1).write.mode("append").parquet(table_path(self.root, _LOG))

    def live(self, table: str) -> DataFrame:
        return read_layer(self.spark, self.root, table)

    def put(self, table: str, rows: DataFrame) -> DataFrame:
        """Write what a table, or its touched parts, will hold."""
        part = (PARTS[table],) if table in PARTS else ()
        write_table(rows, self.folder, table, codec="zstd", partition_by=part)
        # Parts may end up empty, and an empty table has no folders to tell its columns by.
        return self.spark.read.schema(self.live(table).schema).parquet(table_path(self.folder, table))

    def keys(self, name: str, keys: DataFrame) -> DataFrame:
        """Distinct keys as a table of their own: computed once, and broadcast where its size shows that they are few."""
        write_table(keys.distinct(), self.folder, f"keys/{name}")
        return read_layer(self.spark, self.folder, f"keys/{name}")

    def prepare(self, raw: DataFrame) -> None:
        """Write all changed parts of clean tables and profiles beside the warehouse."""
        wh = TripWarehouse(raw, self.cfg)
        write_table(with_trip_reasons(wh.normalized), self.folder, "normalized")
        norm = wh.__dict__["normalized"] = read_layer(self.spark, self.folder, "normalized")
        chain = TripRowChain(wh)
        ids = self.keys("trips", norm.select("trip_id"))
        write_table(norm.select("source_file", business_date_of_file("source_file").alias("stat_date")).distinct(), self.folder, "touched")
        days_of_files = read_layer(self.spark, self.folder, "touched").collect()
        touched = {part: [r[part] for r in days_of_files] for part in ("source_file", "stat_date")}

        delivered = dict(wh.clean_tables()) | {
            "trip_profile": chain.trip_profile, "_stage/road_passes": chain.road_passes, "_stage/grid_events": chain.od_grid_events
        }
        after, changed = {}, {}

        def merge(table: str) -> None:
            new, live, part = delivered[table], self.live(table), F.col(PARTS[table]).isin(touched[PARTS[table]])
            old = live.where(part)
            merged = self.put(table, _having(old, ids, "left_anti").unionByName(new))
            after[table] = live.where(~part).unionByName(merged)
            changed[table] = _having(old, ids).unionByName(new)

        _all(merge, delivered)
        trip, passes, events = (after[t] for t in ("trip_profile", "_stage/road_passes", "_stage/grid_events"))
        days = F.col("stat_date").isin(touched["stat_date"])

        def roads_of(edges: DataFrame) -> DataFrame:
            return trips.directed_edges(edges, trip.where(days)).withColumn("road_id", F.col("route_road_id"))

        vehicle_days, roads, cells = _all(lambda named: self.keys(*named), {
            "vehicle_days": changed["trip_profile"].select("devid", "stat_date"),
            "roads": changed["_stage/road_passes"].select("road_id", "stat_date").unionByName(
                roads_of(changed["route_edges_clean"]).select("road_id", "stat_date")),
            "cells": changed["_stage/grid_events"].select("stat_date", "grid_x", "grid_y"),
        }.items())
        vehicles = vehicle_days.select("devid").distinct()

        def refresh(refreshed: tuple[str, DataFrame | None, DataFrame]) -> None:
            table, keys, rows = refreshed
            if keys is not None:
                live = self.live(table)
                rows = _having(live.where(days) if table in PARTS else live, keys, "left_anti").unionByName(rows)
            self.put(table, rows)

        _all(refresh, [
            ("vehicle_day_profile", vehicle_days, profiles.vehicle_day_profile(
                _having(trip.where(days), vehicle_days), _having(passes.where(days), vehicle_days), self.cfg)),
            ("vehicle_5d_profile", vehicles, profiles.vehicle_5d_profile(_having(trip, vehicles), _having(passes, vehicles), self.cfg)),
            ("vehicle_road_preference", vehicles, profiles.vehicle_road_preference(_having(passes, vehicles), self.cfg)),
            ("road_day_profile", roads, profiles.road_day_profile(
                profiles.road_day_traffic(_having(passes.where(days), roads)),
                profiles.road_day_direction(_having(roads_of(after["route_edges_clean"]), roads)), self.cfg)),
            ("time_slot_profile", None, profiles.time_slot_profile(trip.where(days), passes.where(days), self.cfg)),
            ("region_grid_profile", cells.selectExpr("stat_date", "grid_x || '_' || grid_y AS grid_id"),
             profiles.region_grid_profile(_having(events.where(days), cells), self.cfg)),
        ])

    def carry_out(self) -> None:
        """Replace the touched parts of the warehouse by the prepared ones; doing it again changes nothing."""
        touched = read_layer(self.spark, self.folder, "touched").collect()

        def replace(table: str) -> None:
            live, path = self.live(table), table_path(self.root, table)
            rows = self.spark.read.schema(live.schema).parquet(table_path(self.folder, table))
            writer = rows.write.mode("overwrite").option("compression", "zstd")
            if table not in PARTS:
                writer.parquet(path)
                return
            part = PARTS[table]
            # Only parts with rows replace their folder, so a part that lost its last row gets an empty file.
            emptied = {r[part] for r in touched} - {r[0] for r in rows.select(part).distinct().collect()}
            files = live.where(F.col(part).isin(*emptied)).select("_metadata.file_path").distinct().collect() if emptied else []
            writer.option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
            for folder in {f.file_path.rpartition("/")[0] for f in files}:
                rows.drop(part).limit(0).write.mode("overwrite").parquet(folder)

        _all(replace, (*PARTS, "vehicle_5d_profile", "vehicle_road_preference"))


def _unfinished(spark: SparkSession, root: str) -> dict[str, list[tuple[str, int]]]:
    """Loads into the standing build that were ready but not carried out, with the tables' rows before them."""
    try:
        log = spark.read.schema(_LOG_COLUMNS).parquet(table_path(root, _LOG))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    log = log.join(read_layer(spark, root, layers.BUILD), "build", "left_semi")
    found: dict[str, list[tuple[str, int]]] = {}
    for r in log.join(log.where("state = 'done'").select("load"), "load", "left_anti").collect():
        found.setdefault(r.load, []).append((r.table_name, r.row_count))
    return found


def load_delivery(
    spark: SparkSession, raw: DataFrame, root: str, expectations: DataFrame | None = None, cfg: WarehouseConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the trips of `raw` (as from `read_raw_trips`) to the warehouse at `root`, and run its checks.

    Returns (layer, table_name, rows_before, row_count) of every clean table,
    profile and mart.  An empty delivery changes nothing.
    """
    names = [name for tables in LAYERS.values() for name in tables]
    before = None
    with folders_side_by_side(spark):
        for name, counts in _unfinished(spark, root).items():
            before = spark.createDataFrame(counts, "table_name string, row_count long")
            stopped = _Load(spark, root, name, cfg)
            stopped.carry_out()
            stopped.log("done", before)
        if before is None:
            before = layers.written_counts(spark, root, names)
        load = _Load(spark, root, uuid.uuid4().hex, cfg)
        if not raw.isEmpty():
            load.prepare(raw)
            load.log("ready", before)
            load.carry_out()
    layers.check_profile_layer(spark, root, expectations, cfg)
    after = layers.build_mart_layer(spark, root, cfg).unionByName(layers.written_counts(spark, root, CLEAN_TABLES + PROFILE_TABLES))
    load.log("done", after)
    layer = F.coalesce(*[F.when(F.col("table_name").isin(*tables), layer) for layer, tables in LAYERS.items()])
    return before.withColumnRenamed("row_count", "rows_before").join(after, "table_name").select(
        layer.alias("layer"), "table_name", "rows_before", "row_count"
    )

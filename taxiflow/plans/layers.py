"""Writing the warehouse: clean, profile, mart and report layers.

Each layer reads what the previous one wrote, so a layer's lineage starts at
Parquet files and a lost executor only ever recomputes from the last written
table.  Every table is written with overwrite: running a layer again -- also
after a run that stopped half way -- replaces its tables, so no table ever
holds rows of two runs.

Outputs go under one warehouse root folder, one sub-folder per table, plus
`reports/` for the JSON check reports and `previews/` for CSV previews.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from taxiflow.config import DEFAULT_CONFIG, WarehouseConfig
from taxiflow.operators import services
from taxiflow.operators.clean import CLEAN_TABLES, with_trip_reasons
from taxiflow.operators.marts import MART_NAMES, SOURCE_MARTS, mart_order
from taxiflow.operators.profiles import PROFILE_TABLES
from taxiflow.operators.quality import mart_checks, row_count_checks
from taxiflow.operators.reports import REPORT_DATASET_NAMES as REPORT_DATASETS
from taxiflow.plans.warehouse import ProfileChain, TripRowChain, TripWarehouse, marts_of
from taxiflow.sources.layers import export_preview, export_report, folders_side_by_side, read_layer, table_path, write_table
from taxiflow.sources.staging import staged


# Clean tables are laid out by daily file, profiles and marts by business
# date where they have one, so scans of a day prune the other folders.
_CLEAN_PARTITIONS = {name: ("source_file",) for name in CLEAN_TABLES}


# One row that names the build of the clean layer, so that work prepared for an older one isn't applied.
BUILD = "_stage/build"
# Reports of checks, saved as JSON lines.
REPORT_SCHEMAS = {
    "cleaning_report": "source_file string, counter string, value long",
    "row_count_checks": "table_name string, expected_rows long, actual_rows long, diff long",
    "profile_checks": "check_name string, violation_cnt long",
    "mart_checks": (
        "stat_date_min date, stat_date_max date, stat_date_distinct_cnt long, hourly_row_cnt long, expected_hourly_row_cnt long,"
        " hourly_coverage_ok boolean, peak_top3_row_cnt long, road_top20_row_cnt long, region_top20_row_cnt long,"
        " abnormal_summary_matches_detail boolean, negative_trip_cnt_in_overview long, negative_speed_in_overview long,"
        " negative_trip_cnt_in_hourly long"
    ),
}


def write_tables(tables, root: str, codec: str = "snappy", partition_by=None, parallelism: int = 16) -> dict[str, int]:
    """Write several tables of one layer as concurrent Spark jobs; returns the rows of each, counted on their way.

    The tables of a layer are independent, so their jobs are submitted from
    a small thread pool and share the cluster instead of queueing one behind
    another; Spark runs the tasks of all of them side by side.
    """
    partition_by = partition_by or {}
    items = list(tables.items())
    if not items:
        return {}

    def write(name: str, df: DataFrame) -> int:
        written = Observation()
        counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
        write_table(counted, root, name, codec=codec, partition_by=partition_by.get(name, ()))
        return written.get["rows"]

    with folders_side_by_side(items[0][1].sparkSession), ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(items)))) as pool:
        futures = {name: pool.submit(write, name, df) for name, df in items}
        return {name: f.result() for name, f in futures.items()}


def written_counts(spark: SparkSession, root: str, names: Collection[str], counted: Mapping[str, int] | None = None) -> DataFrame:
    """(table_name, row_count) of written tables; those that weren't `counted` on their way are read back.

    The counts, one row per table, are fixed here: a later build that
    overwrites the tables doesn't change or break them.
    """
    rows = {name: n for name, n in (counted or {}).items() if name in names}
    parts = [
        read_layer(spark, root, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in names if name not in rows
    ]
    if parts:
        rows |= {r.table_name: r.row_count for r in reduce(DataFrame.unionByName, parts).collect()}
    return spark.createDataFrame([(name, rows[name]) for name in names], "table_name string, row_count long")


# ---------------------------------------------------------------- clean layer


def build_clean_layer(spark: SparkSession, raw: DataFrame, root: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean and flatten raw trip records into the five clean tables and a cleaning report.

    `raw` holds one row per distinct trip (see `read_raw_trips`).  The
    normalized records feed five writes and the report, so they are staged
    first, in the shared warehouse, with the reasons of each trip; each table
    then reads only the columns it needs.  An empty delivery fails before any
    table is replaced.  Returns (table_name, row_count) of the written tables.
    """
    wh = TripWarehouse(raw, cfg)
    write_table(with_trip_reasons(wh.normalized), root, "_stage/normalized", codec="zstd")
    norm = read_layer(spark, root, "_stage/normalized")
    if norm.isEmpty():
        raise ValueError("the raw delivery holds no trip records")
    wh.__dict__["normalized"] = norm
    write_table(spark.createDataFrame([(uuid.uuid4().hex,)], "build string"), root, BUILD)
    rows = write_tables(dict(wh.clean_tables()), root, codec="snappy", partition_by=_CLEAN_PARTITIONS)
    export_report(wh.cleaning_report, table_path(root, "reports/cleaning_report"))
    return written_counts(spark, root, CLEAN_TABLES, rows)


def read_clean_layer(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_layer(spark, root, name) for name in CLEAN_TABLES}


# ---------------------------------------------------------------- profile layer


def build_profile_layer(
    spark: SparkSession, root: str, expectations: DataFrame | None = None, cfg: WarehouseConfig = DEFAULT_CONFIG,
    clean: DataFrame | None = None,
) -> DataFrame:
    """Seven profile tables from the written clean tables, plus row-count and invariant checks.

    The per-trip point measures, the trip profile and the road passes feed
    most other profiles, so they are written first and the rest is built from
    the written copies (measures and passes as staging tables).  Route
    geometries are never read.  `clean` is what `build_clean_layer` returned
    for these clean tables; without it their rows are counted again.
    Returns (table_name, row_count, expected_rows, diff) per profile.
    """
    c = read_clean_layer(spark, root)
    chain = ProfileChain(
        c["trips_clean"], c["gps_points_clean"], c["matched_segments_clean"], c["route_edges_clean"], cfg
    )
    # Distance and endpoints come from one window over the GPS points; it is
    # staged once and read back by the trip profile and the map-cell events.
    write_table(chain.point_measures, root, "_stage/point_measures", codec="zstd")
    chain.__dict__["point_measures"] = read_layer(spark, root, "_stage/point_measures")
    rows = {r.table_name: r.row_count for r in clean.collect()} if clean is not None else {}
    rows |= write_tables(
        {"trip_profile": chain.trip_profile, "_stage/road_passes": chain.road_passes, "_stage/grid_events": chain.od_grid_events},
        root, codec="zstd",
        partition_by={name: ("stat_date",) for name in ("trip_profile", "_stage/road_passes", "_stage/grid_events")},
    )
    chain.__dict__["trip_profile"] = read_layer(spark, root, "trip_profile")
    chain.__dict__["road_passes"] = read_layer(spark, root, "_stage/road_passes")
    chain.__dict__["od_grid_events"] = read_layer(spark, root, "_stage/grid_events")
    chain.__dict__["trip_business_time"] = chain.trip_profile.select(
        "trip_id", "devid", "source_file", "stat_date", "biz_start_time", "biz_end_time", "biz_start_hour",
        "biz_end_hour", "time_period_type", "night_trip_flag", "morning_peak_trip_flag",
        "evening_peak_trip_flag", "peak_trip_flag", "trip_duration_min",
    )
    by_date = {"vehicle_day_profile", "road_day_profile", "time_slot_profile", "region_grid_profile"}
    rows |= write_tables(
        {name: getattr(chain, name) for name in PROFILE_TABLES[1:]}, root, codec="zstd",
        partition_by={name: ("stat_date",) for name in by_date},
    )
    return check_profile_layer(spark, root, expectations, cfg, rows)


def check_profile_layer(
    spark: SparkSession, root: str, expectations: DataFrame | None = None, cfg: WarehouseConfig = DEFAULT_CONFIG,
    counted: Mapping[str, int] | None = None,
) -> DataFrame:
    """Save the invariant and row-count checks of the written profiles; (table_name, row_count, expected_rows, diff) of each."""
    c = read_clean_layer(spark, root)
    checks = ProfileChain(c["trips_clean"], c["gps_points_clean"], c["matched_segments_clean"],
                          c["route_edges_clean"], cfg)
    checks.__dict__.update(read_profile_layer(spark, root))
    export_report(checks.profile_checks, table_path(root, "reports/profile_checks"))
    counts = written_counts(spark, root, CLEAN_TABLES + PROFILE_TABLES, counted)
    if expectations is None:
        expected = counts.withColumn("expected_rows", F.lit(None).cast("long"))
    else:
        export_report(row_count_checks(counts, expectations), table_path(root, "reports/row_count_checks"))
        expected = counts.join(expectations.select("table_name", "expected_rows"), "table_name", "left")
    return expected.where(F.col("table_name").isin(*PROFILE_TABLES)).select(
        "table_name", "row_count", "expected_rows", (F.col("row_count") - F.col("expected_rows")).alias("diff")
    )


def read_profile_layer(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_layer(spark, root, name) for name in PROFILE_TABLES}


# ---------------------------------------------------------------- mart layer


def build_mart_layer(spark: SparkSession, root: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 23 marts from the written profiles, each stored in its documented order, plus mart checks.

    Marts are small (per day, vehicle, road-day or cell-day), so each is
    range-sorted into its stored order on write.  Those that others are made
    of come first, and the others read their written copies.
    """
    m = marts_of(read_profile_layer(spark, root), cfg)
    rows = write_tables({f"ads_{name}": m[name].orderBy(*mart_order(name)) for name in SOURCE_MARTS}, root)
    m.read_from({name: read_layer(spark, root, f"ads_{name}") for name in SOURCE_MARTS})
    rows |= write_tables(
        {f"ads_{name}": m[name].orderBy(*mart_order(name)) for name in MART_NAMES if name not in SOURCE_MARTS}, root
    )
    written = {name: read_layer(spark, root, f"ads_{name}") for name in MART_NAMES}
    export_report(mart_checks(written), table_path(root, "reports/mart_checks"))
    return written_counts(spark, root, [f"ads_{n}" for n in MART_NAMES], rows)


def read_mart_layer(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_layer(spark, root, f"ads_{name}") for name in MART_NAMES}


# ---------------------------------------------------------------- service tables


def build_service_layer(spark: SparkSession, raw: DataFrame, root: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the seven tables behind the dashboard's services; returns (table_name, row_count) of each.

    Normalized records are staged once for all tables.  An empty delivery
    fails before any table is replaced.
    """
    wh = TripWarehouse(raw, cfg)
    wh.__dict__["normalized"] = staged(wh.normalized, "normalized")
    if wh.normalized.isEmpty():
        raise ValueError("the raw delivery holds no trip records")
    chain = TripRowChain(wh)
    areas = staged(services.demand_areas(chain.od_grid_events), "areas")
    tables = {
        "od_flow_daily": services.od_flow_daily(chain.rows, cfg),
        "road_speed_hourly": services.road_speed_hourly(wh.matched_segments_clean, cfg),
        "trip_replay_minutes": services.trip_replay_minutes(wh.gps_points_clean, cfg),
        "order_length_by_cell": services.order_length_by_cell(chain.rows, cfg),
        "demand_areas": areas,
        "area_driver_ranking": services.area_driver_ranking(chain.rows, areas, cfg),
        "vehicle_utilization_daily": services.vehicle_utilization_daily(chain.trip_business_time),
    }
    return written_counts(spark, root, tables, write_tables(tables, root))


# ---------------------------------------------------------------- report datasets and previews


def build_report_datasets(spark: SparkSession, root: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every chart dataset from the written marts, each written as its own table."""
    from taxiflow.operators.reports import build_report_datasets as datasets_of

    datasets = datasets_of(read_mart_layer(spark, root), cfg)
    rows = write_tables({f"report/{name}": datasets[name] for name in REPORT_DATASETS}, root)
    return written_counts(spark, root, [f"report/{n}" for n in REPORT_DATASETS], rows).select(
        F.regexp_replace("table_name", "^report/", "").alias("table_name"), "row_count"
    )


def export_mart_previews(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """First `n` rows of every written mart, in its stored order, as one CSV with a header per mart."""
    rows = []
    for name in MART_NAMES:
        mart = read_layer(spark, root, f"ads_{name}")
        rows.append((f"ads_{name}", export_preview(mart, mart_order(name), table_path(root, f"previews/ads_{name}"), n)))
    return spark.createDataFrame(rows, "table_name string, preview_rows long")


def rebuild_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    expectations: DataFrame | None = None,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Clean, profile, mart and report layers in order, each reading what the previous one wrote.

    Every layer overwrites its tables, so a run started again from the
    beginning after a stop ends with the same tables as one uninterrupted run.
    Returns (layer, table_name, row_count) of every written table.
    """
    clean = build_clean_layer(spark, raw, root, cfg)
    profile = build_profile_layer(spark, root, expectations, cfg, clean)
    mart = build_mart_layer(spark, root, cfg)
    report = build_report_datasets(spark, root, cfg)
    parts = [
        clean.select(F.lit("clean").alias("layer"), "table_name", "row_count"),
        profile.select(F.lit("profile").alias("layer"), "table_name", "row_count"),
        mart.select(F.lit("mart").alias("layer"), "table_name", "row_count"),
        report.select(F.lit("report").alias("layer"), "table_name", "row_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

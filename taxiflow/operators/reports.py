"""Report datasets: the tables behind each chart of the daily report.

Each one reshapes a mart (pivot, top-k, counts, long-form series).  Fixed
label lists (levels, hours) make the shape of the result independent of
which labels happen to occur.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.config import DEFAULT_CONFIG, WarehouseConfig
from taxiflow.operators.marts import with_hour_ranks
from taxiflow.operators.profiles import DRIVER_LEVELS
from taxiflow.operators.trips import DISTANCE_LEVELS, SPEED_LEVELS

HOURS = tuple(range(24))
SPEED_LEVELS_WITH_UNKNOWN = SPEED_LEVELS + ("unknown",)


def _pivot_by_day(df: DataFrame, column: str, labels: Sequence, names: Sequence[str]) -> DataFrame:
    """One row per stat_date, one summed trip_cnt column per listed label (0 when absent)."""
    wide = df.groupBy("stat_date").pivot(column, list(labels)).agg(F.sum("trip_cnt"))
    return wide.select(
        "stat_date",
        *[F.coalesce(F.col(f"`{lbl}`"), F.lit(0)).cast("long").alias(n) for lbl, n in zip(labels, names)],
    )


def hourly_trip_matrix(hourly: DataFrame) -> DataFrame:
    """Business date x hour matrix of trips (columns h00..h23)."""
    return _pivot_by_day(hourly.withColumnRenamed("biz_hour", "_h"), "_h", HOURS, [f"h{h:02d}" for h in HOURS])


def distance_level_mix(structure: DataFrame) -> DataFrame:
    """Per day, trips in each distance level."""
    return _pivot_by_day(structure, "trip_distance_level", DISTANCE_LEVELS, DISTANCE_LEVELS)


def speed_level_mix(structure: DataFrame) -> DataFrame:
    """Per day, trips in each speed level, including unknown speed."""
    return _pivot_by_day(structure, "trip_speed_level", SPEED_LEVELS_WITH_UNKNOWN, SPEED_LEVELS_WITH_UNKNOWN)


def _rows_from_one(one_row: DataFrame, rows: Sequence[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*rows)))


def distance_duration_matrix(structure: DataFrame) -> DataFrame:
    """Trips over all days by distance level (rows) and duration level (columns): always 4 x 4.

    One global aggregate with a conditional sum per cell, then one row per
    distance level, so every cell exists even when no trip falls in it.
    """
    dist, dur = F.col("trip_distance_level"), F.col("trip_duration_level")
    cells = [
        F.coalesce(F.sum(F.when((dist == d) & (dur == u), F.col("trip_cnt"))), F.lit(0)).cast("long").alias(f"{d}__{u}")
        for d in DISTANCE_LEVELS
        for u in DISTANCE_LEVELS
    ]
    one = structure.agg(*cells)
    rows = [
        F.struct(F.lit(d).alias("trip_distance_level"), *[F.col(f"{d}__{u}").alias(u) for u in DISTANCE_LEVELS])
        for d in DISTANCE_LEVELS
    ]
    return _rows_from_one(one, rows)


def driver_level_counts(vehicles: DataFrame) -> DataFrame:
    """Vehicles per driver activity level, all four levels listed."""
    lvl = F.col("driver_activity_level")
    one = vehicles.agg(*[F.count_if(lvl == l).alias(l) for l in DRIVER_LEVELS])
    rows = [F.struct(F.lit(l).alias("driver_activity_level"), F.col(l).alias("vehicle_cnt")) for l in DRIVER_LEVELS]
    return _rows_from_one(one, rows)


def core_attendance_counts(vehicles: DataFrame) -> DataFrame:
    """Number of core drivers and of full-attendance drivers (one row)."""
    return vehicles.agg(
        F.count_if("core_driver_flag").alias("core_driver_cnt"),
        F.count_if("full_attendance_flag").alias("full_attendance_cnt"),
    )


def top_drivers(vehicles: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """The best-ranked vehicles by total trips."""
    return vehicles.where(F.col("rank_by_total_trip_cnt") <= cfg.report_top_k).select(
        "rank_by_total_trip_cnt", "devid", "total_trip_cnt", "active_day_cnt", "driver_activity_level"
    )


def top_roads_by(hotspot: DataFrame, metric: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day, the roads highest on `metric` (pass_cnt or peak_pass_cnt), ties by road id."""
    if metric not in ("pass_cnt", "peak_pass_cnt"):
        raise ValueError(f"unknown metric {metric!r}")
    w = Window.partitionBy("stat_date").orderBy(F.col(metric).desc_nulls_last(), F.col("road_id").asc_nulls_last())
    ranked = hotspot.select("stat_date", "road_id", F.col(metric).alias("metric_value"), F.row_number().over(w).alias("position"))
    return ranked.where(F.col("position") <= cfg.report_top_k).select(
        F.lit(metric).alias("metric"), "stat_date", F.col("position").cast("long").alias("position"), "road_id",
        F.col("metric_value").cast("long").alias("metric_value"),
    )


def direction_bias_counts(hotspot: DataFrame) -> DataFrame:
    """Road-days per direction bias class."""
    return hotspot.groupBy("direction_bias").agg(F.count(F.lit(1)).alias("road_day_cnt"))


def hotspot_map_points(region_hotspot: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily top cells with centres and a marker weight scaled to the day's busiest cell."""
    top = region_hotspot.where(F.col("rank_by_total_od") <= cfg.report_top_k)
    day_max = F.max("total_od_trip_cnt").over(Window.partitionBy("stat_date"))
    weight = F.greatest(F.lit(cfg.marker_max_weight) * F.col("total_od_trip_cnt") / day_max, F.lit(cfg.marker_min_weight))
    return top.select(
        "stat_date", "rank_by_total_od", "grid_id", "grid_center_lon", "grid_center_lat", "total_od_trip_cnt",
        weight.cast("double").alias("marker_weight"),
    )


def top_pickup_dropoff_cells(region_hotspot: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """The cells with most pickups and with most dropoffs over all days (ties by grid_id as text).

    Each top-k is an `orderBy().limit()`: a bounded per-partition top-k, so
    no task ever sorts all cells.
    """
    k = cfg.report_cell_top_k
    sums = region_hotspot.groupBy("grid_id").agg(
        F.sum("pickup_trip_cnt").alias("pickup"), F.sum("dropoff_trip_cnt").alias("dropoff")
    )
    parts = []
    for role in ("pickup", "dropoff"):
        top = sums.select("grid_id", F.col(role).alias("event_cnt")).orderBy(
            F.col("event_cnt").desc_nulls_last(), F.col("grid_id").asc_nulls_last()
        ).limit(k)
        pos = F.row_number().over(Window.orderBy(F.col("event_cnt").desc_nulls_last(), F.col("grid_id").asc_nulls_last()))
        parts.append(
            top.select(F.lit(role).alias("role"), pos.cast("long").alias("position"), "grid_id",
                       F.col("event_cnt").cast("long").alias("event_cnt"))
        )
    return parts[0].unionByName(parts[1])


def grid_role_counts(region_hotspot: DataFrame) -> DataFrame:
    """Cell-days per pickup / dropoff role class."""
    return region_hotspot.groupBy("grid_role_bias").agg(F.count(F.lit(1)).alias("cell_day_cnt"))


# Series of the charts, as (chart, column).
_DAILY_SERIES = (
    ("01", "total_trip_cnt"), ("01", "active_vehicle_cnt"), ("02", "global_avg_speed_kmh"), ("02", "avg_vehicle_speed_kmh"),
    ("03", "night_active_vehicle_cnt"), ("03", "peak_active_vehicle_cnt"),
)
_GROWTH_SERIES = (("04", "trip_cnt_dod_growth"), ("04", "active_vehicle_dod_growth"), ("05", "speed_dod_change"))
_HOURLY_SERIES = (("06", "trip_cnt"), ("07", "vehicle_cnt"), ("08", "avg_speed_kmh"))
_TOP_HOUR_SERIES = (("10", "trip_cnt"), ("11", "trip_share_in_day"))


def _point(chart: str, column: str, x: str = "NULL", null: str = "NULL") -> str:
    return (
        f"named_struct('chart', '{chart}', 'series', '{column}', 'date_label', CAST(stat_date AS STRING),"
        f" 'x', CAST({x} AS INT), 'value', coalesce(CAST({column} AS DOUBLE), {null}))"
    )


def report_series(growth: DataFrame, hourly: DataFrame, top_k: int = DEFAULT_CONFIG.peak_top_k) -> DataFrame:
    """Date-labelled series behind the daily, growth, hourly and top-hour charts, in long form.

    The growth table holds the daily overview's columns too, and the busiest
    hours are hours with a low rank, so each table is read once and every row
    is turned into its points.
    """
    daily = [_point(*s) for s in _DAILY_SERIES] + [_point(*s, null="0D") for s in _GROWTH_SERIES]
    hours = ", ".join(_point(*s, x="biz_hour") for s in _HOURLY_SERIES)
    top = ", ".join(_point(*s, x="rank_in_day") for s in _TOP_HOUR_SERIES)
    return growth.select(F.expr(f"inline(array({', '.join(daily)}))")).unionByName(
        with_hour_ranks(hourly).select(
            F.expr(f"inline(concat(array({hours}), CASE WHEN rank_in_day <= {top_k} THEN array({top}) ELSE slice(array({top}), 1, 0) END))")
        )
    )


class ReportDatasets(Mapping):
    """Every chart dataset over the marts, each built on first access."""

    def __init__(self, marts: Mapping[str, DataFrame], cfg: WarehouseConfig = DEFAULT_CONFIG):
        self.marts = marts
        self.cfg = cfg
        self._built: dict[str, DataFrame] = {}

    def _build(self, name: str) -> DataFrame:
        m, cfg = self.marts, self.cfg
        builders = {
            "hourly_trip_matrix": lambda: hourly_trip_matrix(m["hourly_trend"]),
            "distance_level_mix": lambda: distance_level_mix(m["trip_structure_daily"]),
            "speed_level_mix": lambda: speed_level_mix(m["trip_structure_daily"]),
            "distance_duration_matrix": lambda: distance_duration_matrix(m["trip_structure_daily"]),
            "driver_level_counts": lambda: driver_level_counts(m["vehicle_profile_5d"]),
            "core_attendance_counts": lambda: core_attendance_counts(m["vehicle_profile_5d"]),
            "top_drivers": lambda: top_drivers(m["vehicle_profile_5d"], cfg),
            "top_roads_by_pass_cnt": lambda: top_roads_by(m["road_hotspot_feature_daily"], "pass_cnt", cfg),
            "top_roads_by_peak_pass_cnt": lambda: top_roads_by(m["road_hotspot_feature_daily"], "peak_pass_cnt", cfg),
            "direction_bias_counts": lambda: direction_bias_counts(m["road_hotspot_feature_daily"]),
            "hotspot_map_points": lambda: hotspot_map_points(m["region_hotspot_role_daily"], cfg),
            "top_pickup_dropoff_cells": lambda: top_pickup_dropoff_cells(m["region_hotspot_role_daily"], cfg),
            "grid_role_counts": lambda: grid_role_counts(m["region_hotspot_role_daily"]),
            "report_series": lambda: report_series(m["daily_growth_compare"], m["hourly_trend"], cfg.peak_top_k),
        }
        return builders[name]()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in REPORT_DATASET_NAMES:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def __iter__(self):
        return iter(REPORT_DATASET_NAMES)

    def __len__(self) -> int:
        return len(REPORT_DATASET_NAMES)


REPORT_DATASET_NAMES = (
    "hourly_trip_matrix",
    "distance_level_mix",
    "speed_level_mix",
    "distance_duration_matrix",
    "driver_level_counts",
    "core_attendance_counts",
    "top_drivers",
    "top_roads_by_pass_cnt",
    "top_roads_by_peak_pass_cnt",
    "direction_bias_counts",
    "hotspot_map_points",
    "top_pickup_dropoff_cells",
    "grid_role_counts",
    "report_series",
)


def build_report_datasets(marts: Mapping[str, DataFrame], cfg: WarehouseConfig = DEFAULT_CONFIG) -> ReportDatasets:
    """Every chart dataset from the marts, keyed by dataset name, built on access."""
    return ReportDatasets(marts, cfg)

"""Data-quality checks: row counts against expectations, profile invariants, mart consistency.

Checks only report; they never fail a run.  Each is a small aggregate over
the tables it checks, returned as a DataFrame to be saved as JSON.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxiflow.config import DEFAULT_CONFIG, WarehouseConfig
from taxiflow.operators.clean import cleaning_report, invalid_reason_distribution, trip_size_distribution
from taxiflow.sources.raw import business_date_of_file

__all__ = [
    "cleaning_report",
    "invalid_reason_distribution",
    "trip_size_distribution",
    "table_row_counts",
    "row_count_checks",
    "profile_checks",
    "mart_checks",
]


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of each table, as one lazily evaluated DataFrame."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count_checks(counts: DataFrame, expectations: DataFrame) -> DataFrame:
    """Expected vs actual rows for every expectation; actual is NULL for an unknown table."""
    j = expectations.select("table_name", "expected_rows").join(counts, "table_name", "left")
    return j.select(
        "table_name",
        "expected_rows",
        F.col("row_count").alias("actual_rows"),
        (F.col("row_count") - F.col("expected_rows")).alias("diff"),
    )


def _long(one_row: DataFrame, names: list[str]) -> DataFrame:
    return one_row.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violation_cnt")) for n in names]))
    )


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def profile_checks(
    trip_profile: DataFrame,
    trips: DataFrame,
    vehicle_day: DataFrame,
    vehicle_5d: DataFrame,
    road_day: DataFrame,
    grid: DataFrame,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Nine invariant violation counts over the profiles, each expected to be 0."""
    shift = F.make_dt_interval(F.lit(0), F.lit(cfg.gps_offset_hours))
    times = trips.select("trip_id", "matched_start_time_utc", "gps_start_time_utc")
    tp = trip_profile.join(times, "trip_id", "left")
    matched = F.col("has_matched_segments")
    trip_side = tp.agg(
        F.count_if(~F.col("stat_date").eqNullSafe(business_date_of_file("source_file"))).alias("trip_stat_date_mismatch_cnt"),
        F.count_if(matched & ~F.col("biz_start_time").eqNullSafe(F.col("matched_start_time_utc"))).alias(
            "matched_time_priority_mismatch_cnt"
        ),
        F.count_if(~matched & ~F.col("biz_start_time").eqNullSafe(F.col("gps_start_time_utc") - shift)).alias(
            "gps_fallback_mismatch_cnt"
        ),
        F.count_if(F.col("trip_distance_km") < 0).alias("negative_trip_distance_cnt"),
        F.count_if(F.col("avg_speed_kmh") < 0).alias("negative_avg_speed_cnt"),
    )
    parts = [
        _long(trip_side, [
            "trip_stat_date_mismatch_cnt", "matched_time_priority_mismatch_cnt", "gps_fallback_mismatch_cnt",
            "negative_trip_distance_cnt", "negative_avg_speed_cnt",
        ]),
        _long(vehicle_day.agg(F.count_if(_blank("trip_frequency_level")).alias("blank_trip_frequency_level_cnt")),
              ["blank_trip_frequency_level_cnt"]),
        _long(vehicle_5d.agg(F.count_if(_blank("driver_activity_level")).alias("blank_driver_activity_level_cnt")),
              ["blank_driver_activity_level_cnt"]),
        _long(road_day.agg(F.count_if(_blank("road_activity_level")).alias("blank_road_activity_level_cnt")),
              ["blank_road_activity_level_cnt"]),
        _long(grid.agg(F.count_if(_blank("grid_activity_level")).alias("blank_grid_activity_level_cnt")),
              ["blank_grid_activity_level_cnt"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_checks(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Coverage, reconciliation and sign checks over the marts, as one row.

    The overview is aggregated to its one row; every other figure is a
    scalar subquery over its mart, each a global count.
    """

    def count_of(name: str) -> Column:
        return marts[name].agg(F.count(F.lit(1))).scalar()

    hourly = marts["hourly_trend"]
    hourly_rows = count_of("hourly_trend")
    negative_hourly = hourly.agg(F.count_if(F.col("trip_cnt") < 0)).scalar()
    detail_rows = count_of("abnormal_vehicle_daily_detail")
    summary_sum = marts["abnormal_vehicle_daily_summary"].agg(F.sum("abnormal_vehicle_cnt")).scalar()
    ov = marts["daily_overview"].agg(
        F.min("stat_date").alias("stat_date_min"),
        F.max("stat_date").alias("stat_date_max"),
        F.count_distinct("stat_date").alias("stat_date_distinct_cnt"),
        F.count_if(F.col("total_trip_cnt") < 0).alias("negative_trip_cnt_in_overview"),
        F.count_if(F.col("global_avg_speed_kmh") < 0).alias("negative_speed_in_overview"),
    )
    expected = F.col("stat_date_distinct_cnt") * F.lit(24)
    return ov.select(
        "stat_date_min",
        "stat_date_max",
        "stat_date_distinct_cnt",
        hourly_rows.alias("hourly_row_cnt"),
        expected.cast("long").alias("expected_hourly_row_cnt"),
        (hourly_rows == expected).alias("hourly_coverage_ok"),
        count_of("peak_window_top3_daily").alias("peak_top3_row_cnt"),
        count_of("road_top20_daily").alias("road_top20_row_cnt"),
        count_of("region_top20_daily").alias("region_top20_row_cnt"),
        (detail_rows == F.coalesce(summary_sum, F.lit(0))).alias("abnormal_summary_matches_detail"),
        "negative_trip_cnt_in_overview",
        "negative_speed_in_overview",
        negative_hourly.alias("negative_trip_cnt_in_hourly"),
    )

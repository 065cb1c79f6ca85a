"""Documented ad-hoc lookups over the profiles and clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.sources.raw import business_date_of_file


def daily_moving_speed(vehicle_day: DataFrame) -> DataFrame:
    """Per day, distance over time across vehicle-days whose total duration is positive."""
    moved = vehicle_day.where(F.col("total_duration_min") > 0)
    agg = moved.groupBy("stat_date").agg(
        F.sum("total_distance_km").alias("total_distance_km"), F.sum("total_duration_min").alias("total_duration_min")
    )
    return agg.select("*", (F.col("total_distance_km") / (F.col("total_duration_min") / F.lit(60.0))).alias("moving_avg_speed_kmh"))


def wide_coverage_vehicles(vehicle_day: DataFrame, min_roads: int, min_trips: int) -> DataFrame:
    """Vehicle-days with strictly more than `min_roads` distinct roads and `min_trips` trips."""
    return vehicle_day.where((F.col("road_coverage_cnt") > min_roads) & (F.col("trip_cnt") > min_trips)).select(
        "devid", "stat_date", "road_coverage_cnt", "trip_cnt", "total_distance_km"
    )


def sustained_core_vehicles(vehicle_5d: DataFrame) -> DataFrame:
    """Core drivers with full attendance."""
    return vehicle_5d.where(F.col("core_driver_flag") & F.col("full_attendance_flag")).select(
        "devid", "active_day_cnt", "total_trip_cnt", "avg_daily_trip_cnt", "total_distance_km"
    )


def trips_by_gps_date(trips: DataFrame) -> DataFrame:
    """Trips per vehicle and UTC calendar date of the GPS start (session time zone ignored)."""
    gps_date = F.date_from_unix_date(F.floor(F.col("gps_start_ts") / F.lit(86400)).cast("int"))
    return trips.groupBy("devid", gps_date.alias("gps_date")).agg(F.count(F.lit(1)).alias("trip_cnt"))


def vehicle_road_counts(segments: DataFrame) -> DataFrame:
    """Matched segments per vehicle and road: no validity filter, NULL keys kept as their own values."""
    return segments.groupBy("devid", "road_id").agg(F.count(F.lit(1)).alias("segment_cnt"))


def vehicle_gps_day_mismatch(trips: DataFrame) -> DataFrame:
    """Per daily file, trips and vehicles whose GPS start has another UTC date than the file name.

    Trips without a GPS start count as trips, not as mismatches.
    """
    gps_day = F.date_from_unix_date(F.floor(F.col("gps_start_ts") / F.lit(86400)).cast("int"))
    dated = trips.select("source_file", business_date_of_file("source_file").alias("stat_date"), "devid", gps_day.alias("gps_day"))
    elsewhere = F.col("gps_day") != F.col("stat_date")
    return dated.groupBy("source_file", "stat_date").agg(
        F.count(F.lit(1)).alias("trip_cnt"),
        F.count_if(elsewhere).alias("mismatch_trip_cnt"),
        F.count_distinct(F.when(elsewhere, F.col("devid"))).alias("mismatch_vehicle_cnt"),
    ).select("*", (F.col("mismatch_trip_cnt") / F.col("trip_cnt")).alias("mismatch_ratio"))


def late_start_trips_daily(trip_profile: DataFrame, gps_offset_hours: int = 8) -> DataFrame:
    """Per business day (file date): trips that started on another local calendar date.

    A daily file may hold trips that began the evening before its business
    date.  The start date is the calendar date of the business start instant
    on the business wall clock (UTC + offset), computed from epoch seconds so
    the session time zone does not matter.  Trips without a start time are
    counted apart.
    """
    local_day = F.floor((F.unix_seconds("biz_start_time") + F.lit(gps_offset_hours * 3600)) / F.lit(86400))
    start_date = F.date_from_unix_date(local_day.cast("int"))
    agg = trip_profile.groupBy("stat_date").agg(
        F.count(F.lit(1)).alias("total_trip_cnt"),
        F.count_if(start_date < F.col("stat_date")).alias("late_start_trip_cnt"),
        F.count_if(start_date > F.col("stat_date")).alias("next_day_start_trip_cnt"),
        F.count_if(F.col("biz_start_time").isNull()).alias("unknown_start_trip_cnt"),
    )
    return agg.select("*", (F.col("late_start_trip_cnt") / F.col("total_trip_cnt")).alias("late_start_trip_ratio"))

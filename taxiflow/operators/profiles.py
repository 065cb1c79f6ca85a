"""Profiles: per vehicle-day, vehicle, road-day, time slot and map cell.

Inputs are the trip profile and the pass / edge tables of `trips`.  Every
profile is a grouped aggregate whose partial (map-side) step shrinks the rows
before the shuffle; hot keys (one vehicle may hold a large share of all
trips) only ever meet the reducer as pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.config import DEFAULT_CONFIG, WarehouseConfig
from taxiflow.functions.columns import (
    PERIOD_LABELS_ALPHABETICAL,
    bands,
    period_of_hour,
    safe_div,
)

FREQUENCY_LEVELS = ("low", "medium", "high", "very_high")
DRIVER_LEVELS = ("low", "medium", "high", "core")
ROAD_LEVELS = ("long_tail", "normal", "active", "hot")
SLOT_LEVELS = ("low", "medium", "high", "hot")
GRID_LEVELS = ("long_tail", "normal", "active", "hotspot")


# ---------------------------------------------------------------- helpers


def _label_counts() -> list[Column]:
    """Trips per period label, one aggregate column per label."""
    return [
        F.expr(f"count_if(time_period_type = '{lbl}')").alias(f"_n_{lbl}") for lbl in PERIOD_LABELS_ALPHABETICAL
    ]


def _dominant_label() -> tuple[Column, Column]:
    """(label, count) of the most frequent period; ties go to the alphabetically first.

    The label set is closed, so the mode is a fixed-width pick over the
    per-label counts instead of a second aggregation.
    """
    counts = [f"_n_{lbl}" for lbl in PERIOD_LABELS_ALPHABETICAL]
    top = f"greatest({', '.join(counts)})"
    whens = " ".join(f"WHEN {c} = {top} THEN '{lbl}'" for c, lbl in zip(counts, PERIOD_LABELS_ALPHABETICAL))
    return F.expr(f"CASE WHEN {top} > 0 THEN CASE {whens} END END"), F.expr(
        f"CASE WHEN {top} > 0 THEN CAST({top} AS BIGINT) END"
    )


def _drop_label_counts(df: DataFrame) -> DataFrame:
    return df.drop(*[f"_n_{lbl}" for lbl in PERIOD_LABELS_ALPHABETICAL])


# ---------------------------------------------------------------- coverage and dominant period


def _coverage(passes: DataFrame, keys: list[str]) -> DataFrame:
    return passes.groupBy(*keys).agg(F.count_distinct("road_id").alias("road_coverage_cnt"))


def vehicle_day_coverage(passes: DataFrame) -> DataFrame:
    return _coverage(passes.where(F.col("devid").isNotNull()), ["devid", "stat_date"])


def vehicle_coverage(passes: DataFrame) -> DataFrame:
    return _coverage(passes.where(F.col("devid").isNotNull()), ["devid"])


def date_hour_coverage(passes: DataFrame) -> DataFrame:
    return _coverage(passes.withColumnRenamed("biz_start_hour", "biz_hour"), ["stat_date", "biz_hour"])


def road_coverage(passes: DataFrame) -> DataFrame:
    """Distinct roads per vehicle-day, per vehicle and per date-hour, told apart by `grain`."""
    null_date = F.lit(None).cast("date")
    null_hour = F.lit(None).cast("int")
    null_dev = F.lit(None).cast("long")
    vd = vehicle_day_coverage(passes).select(
        F.lit("vehicle_day").alias("grain"), "devid", "stat_date", null_hour.alias("biz_hour"), "road_coverage_cnt"
    )
    v = vehicle_coverage(passes).select(
        F.lit("vehicle").alias("grain"), "devid", null_date.alias("stat_date"), null_hour.alias("biz_hour"),
        "road_coverage_cnt",
    )
    dh = date_hour_coverage(passes).select(
        F.lit("date_hour").alias("grain"), null_dev.alias("devid"), "stat_date", "biz_hour", "road_coverage_cnt"
    )
    return vd.unionByName(v).unionByName(dh)


def dominant_period(trip_profile: DataFrame) -> DataFrame:
    """Most frequent time period per vehicle-day and per vehicle (alphabetical tie-break)."""
    known = trip_profile.where(F.col("devid").isNotNull())
    out = []
    for grain, keys in (("vehicle_day", ["devid", "stat_date"]), ("vehicle", ["devid"])):
        agg = known.groupBy(*keys).agg(*_label_counts())
        label, cnt = _dominant_label()
        date = F.col("stat_date") if "stat_date" in keys else F.lit(None).cast("date")
        out.append(
            agg.select(
                F.lit(grain).alias("grain"), "devid", date.alias("stat_date"),
                label.alias("dominant_time_period"), cnt.alias("dominant_trip_cnt"),
            )
        )
    return out[0].unionByName(out[1])


# ---------------------------------------------------------------- vehicle profiles


def vehicle_day_profile(trip_profile: DataFrame, passes: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per vehicle and business day (a NULL devid is its own group)."""
    agg = trip_profile.groupBy("devid", "stat_date").agg(
        F.count(F.lit(1)).alias("trip_cnt"),
        F.count_if("has_matched_segments").alias("matched_trip_cnt"),
        F.sum("trip_distance_km").alias("total_distance_km"),
        F.sum("trip_duration_min").alias("total_duration_min"),
        # Distinct hours as a 24-bit mask: no distinct aggregation needed.
        F.bit_or(F.expr("shiftleft(1, biz_start_hour)")).alias("_hours"),
        F.count_if("night_trip_flag").alias("night_trip_cnt"),
        F.count_if("morning_peak_trip_flag").alias("morning_peak_trip_cnt"),
        F.count_if("evening_peak_trip_flag").alias("evening_peak_trip_cnt"),
        F.count_if("peak_trip_flag").alias("peak_trip_cnt"),
        *_label_counts(),
    )
    joined = agg.join(vehicle_day_coverage(passes), ["devid", "stat_date"], "left")
    label, _ = _dominant_label()
    trips = "trip_cnt"
    dist, dur = F.col("total_distance_km"), F.col("total_duration_min")
    night_ratio = safe_div("night_trip_cnt", trips)
    peak_ratio = safe_div("peak_trip_cnt", trips)
    return joined.select(
        "devid",
        "stat_date",
        "trip_cnt",
        "matched_trip_cnt",
        safe_div("matched_trip_cnt", trips).alias("matched_trip_ratio"),
        "total_distance_km",
        "total_duration_min",
        (dist / F.col(trips)).alias("avg_trip_distance_km"),
        (dur / F.col(trips)).alias("avg_trip_duration_min"),
        F.when(dur > 0, dist / (dur / F.lit(60.0))).alias("avg_speed_kmh"),
        F.coalesce(F.bit_count("_hours"), F.lit(0)).cast("long").alias("active_hour_cnt"),
        F.coalesce(F.col("road_coverage_cnt"), F.lit(0)).cast("long").alias("road_coverage_cnt"),
        "night_trip_cnt",
        night_ratio.alias("night_trip_ratio"),
        "morning_peak_trip_cnt",
        "evening_peak_trip_cnt",
        "peak_trip_cnt",
        peak_ratio.alias("peak_trip_ratio"),
        F.when(F.col("devid").isNotNull(), label).alias("dominant_time_period"),
        bands(trips, cfg.day_trip_cuts, FREQUENCY_LEVELS).alias("trip_frequency_level"),
        (night_ratio >= F.lit(cfg.night_activity_ratio)).alias("night_activity_flag"),
        (peak_ratio >= F.lit(cfg.peak_activity_ratio)).alias("peak_activity_flag"),
    )


def vehicle_5d_profile(trip_profile: DataFrame, passes: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per vehicle over the whole input ("5d" is the whole input, not a rolling window)."""
    agg = trip_profile.groupBy("devid").agg(
        F.count_distinct("stat_date").alias("active_day_cnt"),
        F.count(F.lit(1)).alias("total_trip_cnt"),
        F.sum("trip_distance_km").alias("total_distance_km"),
        F.sum("trip_duration_min").alias("total_duration_min"),
        F.count_if("night_trip_flag").alias("_night"),
        F.count_if("peak_trip_flag").alias("_peak"),
        *_label_counts(),
    )
    joined = agg.join(vehicle_coverage(passes), ["devid"], "left")
    label, _ = _dominant_label()
    trips = "total_trip_cnt"
    dist, dur = F.col("total_distance_km"), F.col("total_duration_min")
    return joined.select(
        "devid",
        "active_day_cnt",
        "total_trip_cnt",
        safe_div(trips, "active_day_cnt").alias("avg_daily_trip_cnt"),
        "total_distance_km",
        "total_duration_min",
        (dist / F.col(trips)).alias("avg_trip_distance_km"),
        F.when(dur > 0, dist / (dur / F.lit(60.0))).alias("avg_speed_kmh"),
        safe_div("_night", trips).alias("night_trip_ratio_5d"),
        safe_div("_peak", trips).alias("peak_trip_ratio_5d"),
        F.coalesce(F.col("road_coverage_cnt"), F.lit(0)).cast("long").alias("road_coverage_cnt_5d"),
        F.when(F.col("devid").isNotNull(), label).alias("dominant_time_period_5d"),
        bands(trips, cfg.driver_trip_cuts, DRIVER_LEVELS).alias("driver_activity_level"),
        (F.col(trips) >= F.lit(cfg.core_driver_trips)).alias("core_driver_flag"),
        (F.col("active_day_cnt") == F.lit(cfg.period_days)).alias("full_attendance_flag"),
    )


def vehicle_road_preference(passes: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each vehicle's top roads by passes, with their share of all its passes.

    The vehicle-road aggregate is partial first, so even the busiest vehicle
    reaches its window as at most one row per road it drove.
    """
    per_road = (
        passes.where(F.col("devid").isNotNull())
        .groupBy("devid", "road_id")
        .agg(F.count(F.lit(1)).alias("pass_cnt"), F.count_distinct("stat_date").alias("active_day_cnt_on_road"))
    )
    by_dev = Window.partitionBy("devid")
    ranked = per_road.select(
        "*",
        F.sum("pass_cnt").over(by_dev).alias("_all"),
        F.row_number().over(by_dev.orderBy(F.desc("pass_cnt"), F.asc("road_id"))).alias("rank_in_device"),
    ).where(F.col("rank_in_device") <= cfg.road_top_k)
    return ranked.select(
        "devid",
        "road_id",
        F.col("rank_in_device").cast("long").alias("rank_in_device"),
        "pass_cnt",
        safe_div("pass_cnt", "_all").alias("pass_ratio"),
        "active_day_cnt_on_road",
        F.when(F.col("rank_in_device") <= cfg.core_route_ranks, F.lit("core_route"))
        .otherwise(F.lit("frequent_route"))
        .alias("preference_level"),
    )


# ---------------------------------------------------------------- road profiles


def road_day_traffic(passes: DataFrame) -> DataFrame:
    """Per road and day: passes, distinct vehicles and trips, peak / night passes.

    A trip has one vehicle and one set of period flags, so passes first fold
    to one row per (road, day, trip); the distinct trip count is then a plain
    row count and only the distinct vehicle count remains.
    """
    per_trip = passes.groupBy("road_id", "stat_date", "trip_id", "devid").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("morning_peak_trip_flag").alias("_m"),
        F.count_if("evening_peak_trip_flag").alias("_e"),
        F.count_if("night_trip_flag").alias("_x"),
    )
    return per_trip.groupBy("road_id", "stat_date").agg(
        F.sum("_n").cast("long").alias("pass_cnt"),
        F.count_distinct("devid").alias("vehicle_cnt"),
        F.count(F.lit(1)).alias("trip_cnt"),
        F.sum("_m").cast("long").alias("morning_peak_pass_cnt"),
        F.sum("_e").cast("long").alias("evening_peak_pass_cnt"),
        F.sum("_x").cast("long").alias("night_pass_cnt"),
    )


def road_day_direction(edges: DataFrame) -> DataFrame:
    """Per road and day, route edges headed exactly 'forward' / 'backward'."""
    return (
        edges.groupBy(F.col("route_road_id").alias("road_id"), "stat_date")
        .agg(
            F.count_if(F.col("route_heading") == "forward").alias("forward_edge_cnt"),
            F.count_if(F.col("route_heading") == "backward").alias("backward_edge_cnt"),
        )
    )


def road_day_profile(traffic: DataFrame, direction: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Road-day traffic with direction balance, activity level and busiest period.

    Road-days seen only in route edges are dropped.
    """
    j = traffic.join(direction, ["road_id", "stat_date"], "left")
    fwd = F.coalesce(F.col("forward_edge_cnt"), F.lit(0)).cast("long")
    bwd = F.coalesce(F.col("backward_edge_cnt"), F.lit(0)).cast("long")
    ratio = safe_div(fwd, fwd + bwd)
    m, e, n = F.col("morning_peak_pass_cnt"), F.col("evening_peak_pass_cnt"), F.col("night_pass_cnt")
    off = F.col("pass_cnt") - m - e - n
    top = F.greatest(m, e, n, off)
    bias_type = (
        F.when(m == top, F.lit("morning_peak"))
        .when(e == top, F.lit("evening_peak"))
        .when(n == top, F.lit("night"))
        .otherwise(F.lit("offpeak"))
    )
    direction_bias = (
        F.when(ratio >= F.lit(cfg.mainly_forward_ratio), F.lit("mainly_forward"))
        .when(ratio <= F.lit(cfg.mainly_backward_ratio), F.lit("mainly_backward"))
        .otherwise(F.lit("balanced"))
    )
    return j.select(
        "road_id",
        "stat_date",
        "pass_cnt",
        "vehicle_cnt",
        "trip_cnt",
        "morning_peak_pass_cnt",
        "evening_peak_pass_cnt",
        "night_pass_cnt",
        safe_div(m + e, "pass_cnt").alias("peak_pass_ratio"),
        fwd.alias("forward_edge_cnt"),
        bwd.alias("backward_edge_cnt"),
        ratio.alias("forward_ratio"),
        direction_bias.alias("direction_bias"),
        bands("pass_cnt", cfg.road_pass_cuts, ROAD_LEVELS).alias("road_activity_level"),
        bias_type.alias("peak_bias_type"),
    )


# ---------------------------------------------------------------- time slots


def time_slot_profile(trip_profile: DataFrame, passes: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every observed business date x hour 0-23, empty slots as zeros.

    The slot grid is (distinct dates) x 24 rows -- it grows with the number
    of days, not with the trips.
    """
    grid = (
        trip_profile.select("stat_date")
        .distinct()
        .select("stat_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("biz_hour"))
    )
    slots = (
        trip_profile.where(F.col("biz_start_hour").isNotNull())
        .groupBy("stat_date", F.col("biz_start_hour").alias("biz_hour"))
        .agg(
            F.count(F.lit(1)).alias("_trips"),
            F.count_if("has_matched_segments").alias("_matched"),
            F.count_distinct("devid").alias("_vehicles"),
            F.sum("trip_distance_km").alias("_dist"),
            F.sum("trip_duration_min").alias("_dur"),
        )
    )
    j = grid.join(slots, ["stat_date", "biz_hour"], "left").join(
        date_hour_coverage(passes), ["stat_date", "biz_hour"], "left"
    )
    trips = F.coalesce(F.col("_trips"), F.lit(0)).cast("long")
    dist = F.coalesce(F.col("_dist"), F.lit(0.0))
    dur = F.coalesce(F.col("_dur"), F.lit(0.0))
    empty = trips == 0
    return j.select(
        F.concat(F.col("stat_date").cast("string"), F.lit("_"), F.lpad(F.col("biz_hour").cast("string"), 2, "0")).alias(
            "time_range_id"
        ),
        "stat_date",
        F.col("biz_hour").cast("int").alias("biz_hour"),
        period_of_hour("biz_hour").alias("time_period_type"),
        trips.alias("trip_cnt"),
        F.coalesce(F.col("_matched"), F.lit(0)).cast("long").alias("matched_trip_cnt"),
        F.coalesce(F.col("_vehicles"), F.lit(0)).cast("long").alias("vehicle_cnt"),
        dist.alias("total_distance_km"),
        dur.alias("total_duration_min"),
        F.when(empty, F.lit(0.0)).otherwise(dist / trips).alias("avg_trip_distance_km"),
        F.when(empty, F.lit(0.0)).otherwise(F.col("_dur") / trips).alias("avg_trip_duration_min"),
        F.when(dur > 0, dist / (dur / F.lit(60.0))).otherwise(F.lit(0.0)).alias("avg_speed_kmh"),
        F.coalesce(F.col("road_coverage_cnt"), F.lit(0)).cast("long").alias("road_coverage_cnt"),
        bands("coalesce(_trips, 0)", cfg.slot_trip_cuts, SLOT_LEVELS).alias("slot_activity_level"),
    )


# ---------------------------------------------------------------- map cells


def od_grid_events(endpoints: DataFrame, business: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """One pickup and one dropoff event per trip in `cell`-degree cells; an end without coordinates is dropped."""
    return grid_events(
        endpoints.join(business.select("trip_id", "devid", "stat_date", "night_trip_flag", "peak_trip_flag"), "trip_id"), cfg
    )


def grid_events(j: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """`od_grid_events` from trips that carry both their endpoints and their date and flags."""
    ends = F.array(
        F.struct(F.lit("pickup").alias("event_type"), F.col("pickup_lon").alias("lon"), F.col("pickup_lat").alias("lat")),
        F.struct(F.lit("dropoff").alias("event_type"), F.col("dropoff_lon").alias("lon"), F.col("dropoff_lat").alias("lat")),
    )
    ev = j.select("trip_id", "devid", "stat_date", "night_trip_flag", "peak_trip_flag", F.explode(ends).alias("_e"))
    cell = F.lit(cfg.grid_cell_deg)
    return ev.where(F.col("_e.lon").isNotNull() & F.col("_e.lat").isNotNull()).select(
        "trip_id",
        F.col("_e.event_type").alias("event_type"),
        "devid",
        "stat_date",
        F.floor(F.col("_e.lon") / cell).cast("long").alias("grid_x"),
        F.floor(F.col("_e.lat") / cell).cast("long").alias("grid_y"),
        "night_trip_flag",
        "peak_trip_flag",
    )


def grid_center(g: Column, cfg: WarehouseConfig) -> Column:
    """Centre of cell index g: (2g + 1) / (2 / cell), i.e. (2g + 1) / 200 for 0.01-degree cells."""
    return (F.lit(2) * g + F.lit(1)).cast("double") / F.lit(2.0 / cfg.grid_cell_deg)


def region_grid_profile(events: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per map cell and business day: pickups, dropoffs, vehicles, night / peak events, role and level."""
    agg = events.groupBy("stat_date", "grid_x", "grid_y").agg(
        F.count_if(F.col("event_type") == "pickup").alias("pickup_trip_cnt"),
        F.count_if(F.col("event_type") == "dropoff").alias("dropoff_trip_cnt"),
        F.count_distinct("devid").alias("active_vehicle_cnt"),
        F.count_if("night_trip_flag").alias("night_od_trip_cnt"),
        F.count_if("peak_trip_flag").alias("peak_od_trip_cnt"),
    )
    total = F.col("pickup_trip_cnt") + F.col("dropoff_trip_cnt")
    ratio = safe_div("pickup_trip_cnt", "pickup_trip_cnt + dropoff_trip_cnt")
    role = (
        F.when(ratio >= F.lit(cfg.pickup_dominant_ratio), F.lit("pickup_dominant"))
        .when(ratio <= F.lit(cfg.dropoff_dominant_ratio), F.lit("dropoff_dominant"))
        .otherwise(F.lit("balanced"))
    )
    return agg.select(
        F.concat(F.col("grid_x").cast("string"), F.lit("_"), F.col("grid_y").cast("string")).alias("grid_id"),
        "stat_date",
        grid_center(F.col("grid_x"), cfg).alias("grid_center_lon"),
        grid_center(F.col("grid_y"), cfg).alias("grid_center_lat"),
        "pickup_trip_cnt",
        "dropoff_trip_cnt",
        total.alias("total_od_trip_cnt"),
        "active_vehicle_cnt",
        "night_od_trip_cnt",
        "peak_od_trip_cnt",
        ratio.alias("pickup_ratio"),
        role.alias("grid_role_bias"),
        bands("pickup_trip_cnt + dropoff_trip_cnt", cfg.grid_event_cuts, GRID_LEVELS).alias("grid_activity_level"),
    )


PROFILE_TABLES = (
    "trip_profile",
    "vehicle_day_profile",
    "vehicle_5d_profile",
    "vehicle_road_preference",
    "road_day_profile",
    "time_slot_profile",
    "region_grid_profile",
)

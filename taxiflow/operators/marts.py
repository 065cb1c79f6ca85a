"""Report marts: report-shaped tables built from the profiles.

Marts read profiles only, never points or segments, so every input here is
already aggregated (per day, vehicle, road-day or cell-day).  Ranks are
1-based `row_number`s within the business day unless stated otherwise.
`MART_SORT_KEYS` holds each mart's stored order (NULLs last both ways).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.config import DEFAULT_CONFIG, WarehouseConfig
from taxiflow.functions.columns import bands_down, first_match, safe_div, tie_average_pct_rank
from taxiflow.functions.ranking import with_rank

PEAK_PERIODS = ("morning_peak", "evening_peak")


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _day_rank(order: str) -> Column:
    """1-based position within the business day, in the SQL ORDER BY `order`."""
    return F.expr(f"CAST(row_number() OVER (PARTITION BY stat_date ORDER BY {order}) AS BIGINT)")


# ---------------------------------------------------------------- daily demand


def daily_overview(vehicle_day: DataFrame, time_slot: DataFrame) -> DataFrame:
    """Per business day: vehicles, trips, distance, duration, two speeds, active vehicles, peak slots, busiest hour."""
    per_day = vehicle_day.groupBy("stat_date").agg(
        F.count(F.lit(1)).alias("active_vehicle_cnt"),
        F.coalesce(F.sum("trip_cnt"), F.lit(0)).cast("long").alias("total_trip_cnt"),
        F.coalesce(F.sum("total_distance_km"), F.lit(0.0)).alias("total_distance_km"),
        F.coalesce(F.sum("total_duration_min"), F.lit(0.0)).alias("total_duration_min"),
        F.avg("avg_speed_kmh").alias("avg_vehicle_speed_kmh"),
        F.count_if("night_activity_flag").alias("night_active_vehicle_cnt"),
        F.count_if("peak_activity_flag").alias("peak_active_vehicle_cnt"),
    )
    slots = time_slot.groupBy("stat_date").agg(
        F.sum(F.when(F.col("time_period_type").isin(*PEAK_PERIODS), F.col("trip_cnt"))).alias("_peak"),
        # Busiest hour, earliest on ties: the max of (trips, -hour).
        F.max(F.struct(F.col("trip_cnt"), (-F.col("biz_hour")).alias("_neg_hour"))).alias("_top"),
    )
    j = per_day.join(slots, "stat_date", "left")
    return j.select(
        "stat_date",
        "active_vehicle_cnt",
        "total_trip_cnt",
        "total_distance_km",
        "total_duration_min",
        "avg_vehicle_speed_kmh",
        "night_active_vehicle_cnt",
        "peak_active_vehicle_cnt",
        F.try_divide(F.col("total_distance_km"), F.col("total_duration_min") / F.lit(60.0)).alias(
            "global_avg_speed_kmh"
        ),
        F.coalesce(F.col("_peak"), F.lit(0)).cast("long").alias("peak_trip_cnt"),
        (-F.col("_top._neg_hour")).cast("int").alias("hourly_peak_hour"),
        F.col("_top.trip_cnt").cast("long").alias("hourly_peak_trip_cnt"),
    )


def daily_growth_compare(overview: DataFrame) -> DataFrame:
    """Daily overview plus the previous observed day's values and day-over-day changes.

    The window has no partition: it runs over one row per business day.
    """
    w = Window.orderBy("stat_date")
    prev_trips = F.lag("total_trip_cnt").over(w)
    prev_veh = F.lag("active_vehicle_cnt").over(w)
    prev_speed = F.lag("global_avg_speed_kmh").over(w)
    with_prev = overview.select(
        "*",
        prev_trips.alias("total_trip_cnt_prev_day"),
        prev_veh.alias("active_vehicle_cnt_prev_day"),
        prev_speed.alias("global_avg_speed_kmh_prev_day"),
    )
    return with_prev.select(
        *overview.columns,
        "total_trip_cnt_prev_day",
        "active_vehicle_cnt_prev_day",
        "global_avg_speed_kmh_prev_day",
        safe_div(F.col("total_trip_cnt") - F.col("total_trip_cnt_prev_day"), "total_trip_cnt_prev_day").alias(
            "trip_cnt_dod_growth"
        ),
        safe_div(
            F.col("active_vehicle_cnt") - F.col("active_vehicle_cnt_prev_day"), "active_vehicle_cnt_prev_day"
        ).alias("active_vehicle_dod_growth"),
        (F.col("global_avg_speed_kmh") - F.col("global_avg_speed_kmh_prev_day")).alias("speed_dod_change"),
    )


def hourly_trend(time_slot: DataFrame) -> DataFrame:
    """Every time slot with its share of the day's trips (0 on a day without trips)."""
    day_total = F.sum("trip_cnt").over(Window.partitionBy("stat_date"))
    share = F.when(day_total == 0, F.lit(0.0)).otherwise(F.col("trip_cnt") / day_total)
    return time_slot.select("*", share.alias("trip_share_in_day"))


def with_hour_ranks(hourly: DataFrame) -> DataFrame:
    """Hourly trend with each hour's rank in its day (trips desc, hour asc)."""
    return hourly.select("*", _day_rank("trip_cnt DESC NULLS LAST, biz_hour ASC NULLS LAST").alias("rank_in_day"))


def peak_window_top3_daily(hourly: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """The busiest hours of each business day."""
    return with_hour_ranks(hourly).where(F.col("rank_in_day") <= cfg.peak_top_k).select(
        "stat_date", "rank_in_day", "biz_hour", "time_period_type", "trip_cnt", "vehicle_cnt", "avg_speed_kmh",
        "trip_share_in_day",
    )


# ---------------------------------------------------------------- trip structure


def time_period_summary_daily(trip_profile: DataFrame) -> DataFrame:
    """Per day and period: trips, share of the day and plain means of the trip measures."""
    agg = trip_profile.groupBy("stat_date", "time_period_type").agg(
        F.count(F.lit(1)).alias("trip_cnt"),
        F.avg("trip_distance_km").alias("avg_trip_distance_km"),
        F.avg("trip_duration_min").alias("avg_trip_duration_min"),
        F.avg("avg_speed_kmh").alias("avg_speed_kmh"),
        F.avg("unique_road_cnt").alias("avg_unique_road_cnt"),
        F.avg("road_repeat_ratio").alias("avg_road_repeat_ratio"),
        F.avg("forward_edge_ratio").alias("avg_forward_edge_ratio"),
    )
    day_total = F.sum("trip_cnt").over(Window.partitionBy("stat_date"))
    return agg.select("*", (F.col("trip_cnt") / day_total).alias("trip_ratio_in_day"))


def trip_structure_daily(trip_profile: DataFrame) -> DataFrame:
    """Trips and share of the day per observed distance x duration x speed level."""
    agg = trip_profile.groupBy(
        "stat_date",
        "trip_distance_level",
        "trip_duration_level",
        F.coalesce(F.col("trip_speed_level"), F.lit("unknown")).alias("trip_speed_level"),
    ).agg(F.count(F.lit(1)).alias("trip_cnt"))
    day_total = F.sum("trip_cnt").over(Window.partitionBy("stat_date"))
    return agg.select("*", (F.col("trip_cnt") / day_total).alias("trip_ratio"))


def trip_efficiency_by_period_daily(period_summary: DataFrame) -> DataFrame:
    """Period summary with each period's rank in the day by mean speed and by mean duration."""
    return period_summary.select(
        "stat_date",
        "time_period_type",
        "trip_cnt",
        "trip_ratio_in_day",
        "avg_trip_distance_km",
        "avg_trip_duration_min",
        "avg_speed_kmh",
        "avg_unique_road_cnt",
        "avg_road_repeat_ratio",
        "avg_forward_edge_ratio",
        _day_rank("avg_speed_kmh DESC NULLS LAST, time_period_type ASC NULLS LAST").alias("speed_rank_in_day"),
        _day_rank("avg_trip_duration_min DESC NULLS LAST, time_period_type ASC NULLS LAST").alias("duration_rank_in_day"),
    )


def trip_complexity_daily(trip_profile: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day: mean road measures, share of complex trips by global percentile thresholds, and the day's own percentiles.

    The two global thresholds are one scalar subquery: exact percentiles over
    all trips (merged from map-side partial buffers that hold one counter per
    distinct value), evaluated once and used as constants.
    """
    q = cfg.complexity_quantile
    unique = F.col("unique_road_cnt").cast("double")
    repeat = F.col("road_repeat_ratio")
    thresholds = trip_profile.agg(F.struct(F.percentile(unique, q).alias("unique"), F.percentile(repeat, q).alias("repeat"))).scalar()
    unique_threshold, repeat_threshold = thresholds["unique"], thresholds["repeat"]
    complex_trip = (unique >= unique_threshold) | (repeat >= repeat_threshold)
    return trip_profile.groupBy("stat_date").agg(
        F.avg("unique_road_cnt").alias("avg_unique_road_cnt"),
        F.avg("road_repeat_ratio").alias("avg_road_repeat_ratio"),
        F.avg("forward_edge_ratio").alias("avg_forward_edge_ratio"),
        (F.count_if(complex_trip) / F.count(F.lit(1))).alias("complex_trip_ratio"),
        F.percentile(unique, q).alias("p75_unique_road_cnt"),
        F.percentile(repeat, q).alias("p75_road_repeat_ratio"),
        F.first(unique_threshold).alias("complexity_unique_threshold"),
        F.first(repeat_threshold).alias("complexity_repeat_threshold"),
    )


# ---------------------------------------------------------------- vehicles


def vehicle_profile_5d(vehicle_5d: DataFrame) -> DataFrame:
    """Vehicle profile with a global rank by total trips desc, devid asc (NULL devid last).

    Vehicles grow with the data, so they are ranked in blocks (`with_rank`)
    rather than by one task sorting every vehicle.
    """
    return with_rank(vehicle_5d, "total_trip_cnt", "devid", "rank_by_total_trip_cnt")


def vehicle_segment_summary_5d(vehicles: DataFrame) -> DataFrame:
    """Vehicles per activity level x dominant period: counts, mean measures, core and attendance shares."""
    return vehicles.groupBy("driver_activity_level", "dominant_time_period_5d").agg(
        F.count(F.lit(1)).alias("vehicle_cnt"),
        F.avg("total_trip_cnt").alias("avg_total_trip_cnt"),
        F.avg("total_distance_km").alias("avg_total_distance_km"),
        F.avg("avg_speed_kmh").alias("avg_speed_kmh"),
        F.avg("night_trip_ratio_5d").alias("avg_night_trip_ratio_5d"),
        F.avg("peak_trip_ratio_5d").alias("avg_peak_trip_ratio_5d"),
        F.count_if("core_driver_flag").alias("core_driver_cnt"),
        F.count_if("full_attendance_flag").alias("full_attendance_cnt"),
    ).select(
        "*",
        (F.col("core_driver_cnt") / F.col("vehicle_cnt")).alias("core_driver_ratio"),
        (F.col("full_attendance_cnt") / F.col("vehicle_cnt")).alias("full_attendance_ratio"),
    )


def vehicle_daily_operating_style(vehicle_day: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each vehicle-day with an operating style and its rank in the day by trips."""
    night, peak = F.col("night_activity_flag"), F.col("peak_activity_flag")
    style = first_match(
        [
            (night & ~peak, "night_shift"),
            (peak & ~night, "peak_shift"),
            (
                F.col("trip_frequency_level").isin("high", "very_high")
                & (F.col("active_hour_cnt") >= cfg.intensive_active_hours),
                "intensive_operation",
            ),
        ],
        "balanced_operation",
    )
    cols = [c for c in vehicle_day.columns if c not in ("devid", "stat_date")]
    styled = vehicle_day.select(
        "stat_date",
        "devid",
        *cols,
        style.alias("operation_style_type"),
    )
    return with_rank(styled, "trip_cnt", "devid", "rank_by_trip_cnt_in_day", within=["stat_date"])


def vehicle_road_preference_topn(preference: DataFrame) -> DataFrame:
    """Top roads per vehicle with preference_score = pass share x active days on the road."""
    return preference.select("*", (F.col("pass_ratio") * F.col("active_day_cnt_on_road")).alias("preference_score"))


def vehicle_route_stability_5d(topn: DataFrame, vehicles: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """How concentrated each vehicle's driving is on its top roads."""
    r = F.col("rank_in_device")
    per_dev = topn.groupBy("devid").agg(
        F.max("pass_ratio").alias("_top1"),
        *[F.max(F.when(r == k, F.col("pass_ratio"))).alias(f"_r{k}") for k in (1, 2, 3)],
        F.count_if(F.col("preference_level") == "core_route").alias("_core"),
        F.count_if(F.col("preference_level") == "frequent_route").alias("_freq"),
    )
    j = vehicles.join(per_dev, "devid", "left")
    # Ranks 1-3 added in rank order, so the sum does not depend on row order.
    top3 = F.lit(0.0)
    for k in (1, 2, 3):
        top3 = top3 + F.coalesce(F.col(f"_r{k}"), F.lit(0.0))
    return j.select(
        "devid",
        "active_day_cnt",
        "total_trip_cnt",
        "driver_activity_level",
        "road_coverage_cnt_5d",
        F.coalesce(F.col("_top1"), F.lit(0.0)).alias("top1_pass_ratio"),
        top3.alias("top3_pass_ratio_sum"),
        F.coalesce(F.col("_core"), F.lit(0)).cast("long").alias("core_route_cnt"),
        F.coalesce(F.col("_freq"), F.lit(0)).cast("long").alias("frequent_route_cnt"),
        bands_down(top3, cfg.route_stability_cuts, ("very_stable", "stable", "mixed", "diversified")).alias(
            "route_stability_level"
        ),
    )


# ---------------------------------------------------------------- roads


def road_hotspot_feature_daily(road_day: DataFrame) -> DataFrame:
    """Road-day profile with peak passes and daily ranks by passes, vehicles and trips."""
    return road_day.select(
        "stat_date",
        "road_id",
        _day_rank("pass_cnt DESC NULLS LAST, road_id ASC NULLS LAST").alias("rank_by_pass_cnt"),
        _day_rank("vehicle_cnt DESC NULLS LAST, road_id ASC NULLS LAST").alias("rank_by_vehicle_cnt"),
        _day_rank("trip_cnt DESC NULLS LAST, road_id ASC NULLS LAST").alias("rank_by_trip_cnt"),
        "pass_cnt",
        "vehicle_cnt",
        "trip_cnt",
        "morning_peak_pass_cnt",
        "evening_peak_pass_cnt",
        (F.col("morning_peak_pass_cnt") + F.col("evening_peak_pass_cnt")).alias("peak_pass_cnt"),
        "night_pass_cnt",
        "peak_pass_ratio",
        "forward_edge_cnt",
        "backward_edge_cnt",
        "forward_ratio",
        "direction_bias",
        "road_activity_level",
        "peak_bias_type",
    )


def road_top20_daily(hotspot: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """The most-passed roads of each day, keeping their full-table ranks."""
    return hotspot.where(F.col("rank_by_pass_cnt") <= cfg.road_top_k_daily).select(
        "stat_date", "road_id", "rank_by_pass_cnt", "rank_by_vehicle_cnt", "rank_by_trip_cnt", "pass_cnt",
        "vehicle_cnt", "trip_cnt", "peak_pass_cnt", "night_pass_cnt", "peak_pass_ratio", "direction_bias",
        "road_activity_level", "peak_bias_type",
    )


def road_watchlist_daily(hotspot: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every road-day scored for flow, peak sensitivity and direction imbalance."""
    max_rank = F.max("rank_by_pass_cnt").over(Window.partitionBy("stat_date"))
    flow = F.when(max_rank <= 1, F.lit(0.0)).otherwise(
        F.lit(1.0) - (F.col("rank_by_pass_cnt") - 1) / (max_rank - 1)
    )
    peak = F.coalesce(F.col("peak_pass_ratio"), F.lit(0.0))
    imbalance = F.lit(2.0) * F.abs(F.coalesce(F.col("forward_ratio"), F.lit(0.5)) - F.lit(0.5))
    scored = hotspot.select(
        "*", flow.alias("flow_score"), peak.alias("peak_sensitivity_score"), imbalance.alias("direction_imbalance_score")
    )
    w1, w2, w3 = cfg.watch_weights
    score = (
        F.lit(w1) * F.col("flow_score")
        + F.lit(w2) * F.col("peak_sensitivity_score")
        + F.lit(w3) * F.col("direction_imbalance_score")
    )
    peaky = F.col("peak_pass_ratio") >= 0.5
    directional = F.col("direction_bias") != "balanced"
    reason = first_match(
        [
            (peaky & directional, "peak_and_directional"),
            (peaky, "peak_sensitive"),
            (directional, "directional_bias"),
            (F.col("road_activity_level") == "hot", "high_activity"),
        ],
        "normal_watch",
    )
    return scored.select(
        "stat_date", "road_id", "pass_cnt", "vehicle_cnt", "trip_cnt", "peak_pass_ratio", "direction_bias",
        "road_activity_level", "peak_bias_type", "flow_score", "peak_sensitivity_score",
        "direction_imbalance_score", score.alias("watch_score"),
        bands_down(score, cfg.watch_level_cuts, ("critical", "high", "medium", "normal")).alias("watch_level"),
        reason.alias("watch_reason"),
    )


# ---------------------------------------------------------------- map cells


def region_hotspot_role_daily(grid: DataFrame) -> DataFrame:
    """Cell-days with daily ranks by total, pickup and dropoff events (ties by grid_id as text)."""
    return grid.select(
        "stat_date",
        "grid_id",
        _day_rank("total_od_trip_cnt DESC NULLS LAST, grid_id ASC NULLS LAST").alias("rank_by_total_od"),
        _day_rank("pickup_trip_cnt DESC NULLS LAST, grid_id ASC NULLS LAST").alias("rank_by_pickup"),
        _day_rank("dropoff_trip_cnt DESC NULLS LAST, grid_id ASC NULLS LAST").alias("rank_by_dropoff"),
        "grid_center_lon",
        "grid_center_lat",
        "pickup_trip_cnt",
        "dropoff_trip_cnt",
        "total_od_trip_cnt",
        "active_vehicle_cnt",
        "night_od_trip_cnt",
        "peak_od_trip_cnt",
        "pickup_ratio",
        "grid_role_bias",
        "grid_activity_level",
    )


def region_top20_daily(hotspot: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """The busiest cells of each day by pickups plus dropoffs."""
    return hotspot.where(F.col("rank_by_total_od") <= cfg.region_top_k_daily).select(
        "stat_date", "grid_id", "rank_by_total_od", "rank_by_pickup", "rank_by_dropoff", "grid_center_lon",
        "grid_center_lat", "pickup_trip_cnt", "dropoff_trip_cnt", "total_od_trip_cnt", "active_vehicle_cnt",
        "peak_od_trip_cnt", "night_od_trip_cnt", "pickup_ratio", "grid_role_bias", "grid_activity_level",
    )


def dispatch_focus_grid_daily(hotspot: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cell-days scored for dispatch priority from within-day percentile ranks."""
    odpv = F.coalesce(safe_div("total_od_trip_cnt", "active_vehicle_cnt"), F.lit(0.0))
    base = hotspot.select("*", odpv.alias("od_per_vehicle"))
    day = ["stat_date"]
    w1, w2, w3, w4 = cfg.dispatch_weights
    surplus = F.greatest(F.col("pickup_ratio") - F.lit(0.5), F.lit(0.0))
    score = (
        F.lit(w1) * tie_average_pct_rank("total_od_trip_cnt", day)
        + F.lit(w2) * tie_average_pct_rank("od_per_vehicle", day)
        + F.lit(w3) * tie_average_pct_rank("peak_od_trip_cnt", day)
        + F.lit(w4) * F.lit(2.0) * surplus
    )
    scored = base.select("*", score.alias("dispatch_score"))
    return scored.select(
        "stat_date", "grid_id", "grid_center_lon", "grid_center_lat", "total_od_trip_cnt", "peak_od_trip_cnt",
        "active_vehicle_cnt", "od_per_vehicle", "pickup_ratio", "dispatch_score",
        bands_down("dispatch_score", cfg.dispatch_level_cuts, ("very_high", "high", "medium", "normal")).alias(
            "dispatch_level"
        ),
    )


def region_bias_daily(grid: DataFrame) -> DataFrame:
    """Cell-days with peak and night shares of their events and a regional bias type."""
    peak = safe_div("peak_od_trip_cnt", "total_od_trip_cnt")
    night = safe_div("night_od_trip_cnt", "total_od_trip_cnt")
    role = F.col("grid_role_bias")
    bias = first_match(
        [
            ((night >= 0.25) & (peak < 0.35), "night_active"),
            ((peak >= 0.45) & (role == "pickup_dominant"), "commute_source"),
            ((peak >= 0.45) & (role == "dropoff_dominant"), "commute_destination"),
            (role == "pickup_dominant", "pickup_source"),
            (role == "dropoff_dominant", "dropoff_sink"),
        ],
        "balanced_mixed",
    )
    return grid.select(
        "stat_date", "grid_id", "grid_center_lon", "grid_center_lat", "total_od_trip_cnt", "peak_od_trip_cnt",
        "night_od_trip_cnt", "pickup_ratio", "grid_role_bias", "grid_activity_level", peak.alias("peak_share"),
        night.alias("night_share"), bias.alias("region_bias_type"),
    )


# ---------------------------------------------------------------- anomalies and quality


def abnormal_vehicle_daily_detail(vehicle_day: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Vehicle-days breaking a low-match, high-speed or night-overactivity rule."""
    low = F.coalesce(F.col("matched_trip_ratio") < F.lit(cfg.low_match_ratio), F.lit(False))
    fast = F.coalesce(F.col("avg_speed_kmh") > F.lit(cfg.high_speed_kmh), F.lit(False))
    night = F.coalesce(
        F.col("night_activity_flag") & F.col("trip_frequency_level").isin("high", "very_high"), F.lit(False)
    )
    flagged = vehicle_day.select(
        "*", low.alias("low_match_flag"), fast.alias("high_speed_flag"), night.alias("night_overactive_flag")
    ).where(F.col("low_match_flag") | F.col("high_speed_flag") | F.col("night_overactive_flag"))
    n_flags = sum(F.col(c).cast("int") for c in ("low_match_flag", "high_speed_flag", "night_overactive_flag"))
    abnormal_type = (
        F.when(n_flags >= 2, F.lit("mixed"))
        .when(F.col("low_match_flag"), F.lit("match_quality"))
        .when(F.col("high_speed_flag"), F.lit("speed_outlier"))
        .otherwise(F.lit("night_operation"))
    )
    reason = F.concat_ws(
        "|",
        F.when(F.col("low_match_flag"), F.lit("low_match_ratio")),
        F.when(F.col("high_speed_flag"), F.lit("high_avg_speed")),
        F.when(F.col("night_overactive_flag"), F.lit("night_overactive")),
    )
    return flagged.select(
        "stat_date", "devid", "trip_cnt", "matched_trip_ratio", "avg_speed_kmh", "night_trip_ratio",
        "trip_frequency_level", "night_activity_flag", "peak_activity_flag", "low_match_flag", "high_speed_flag",
        "night_overactive_flag", abnormal_type.alias("abnormal_type"), reason.alias("abnormal_reason"),
    )


def abnormal_vehicle_daily_summary(detail: DataFrame) -> DataFrame:
    """Per day with abnormal vehicle-days: their number in total and per rule."""
    return detail.groupBy("stat_date").agg(
        F.count(F.lit(1)).alias("abnormal_vehicle_cnt"),
        F.count_if("low_match_flag").alias("low_match_vehicle_cnt"),
        F.count_if("high_speed_flag").alias("high_speed_vehicle_cnt"),
        F.count_if("night_overactive_flag").alias("night_overactive_vehicle_cnt"),
    )


def data_quality_daily(trip_profile: DataFrame, vehicle_day: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day: trips, unmatched and very fast trips with ratios, vehicles with a low match ratio."""
    trips = trip_profile.groupBy("stat_date").agg(
        F.count(F.lit(1)).alias("total_trip_cnt"),
        F.count_if(~F.col("has_matched_segments")).alias("unmatched_trip_cnt"),
        F.count_if(F.col("trip_speed_level") == "very_fast").alias("very_fast_trip_cnt"),
    )
    low = vehicle_day.groupBy("stat_date").agg(
        F.count_if(F.col("matched_trip_ratio") < F.lit(cfg.low_match_ratio)).alias("low_match_vehicle_cnt")
    )
    j = trips.join(low, "stat_date", "left")
    return j.select(
        "stat_date",
        "total_trip_cnt",
        "unmatched_trip_cnt",
        "very_fast_trip_cnt",
        (F.col("unmatched_trip_cnt") / F.col("total_trip_cnt")).alias("unmatched_trip_ratio"),
        (F.col("very_fast_trip_cnt") / F.col("total_trip_cnt")).alias("very_fast_trip_ratio"),
        F.coalesce(F.col("low_match_vehicle_cnt"), F.lit(0)).cast("long").alias("low_match_vehicle_cnt"),
    )


# Stored order of each mart: the order rows are written in and previewed by,
# as (column, descending) keys; NULLs sort last both ways.
MART_SORT_KEYS: dict[str, tuple[tuple[str, bool], ...]] = {
    "daily_overview": (("stat_date", False),),
    "daily_growth_compare": (("stat_date", False),),
    "hourly_trend": (("stat_date", False), ("biz_hour", False)),
    "peak_window_top3_daily": (("stat_date", False), ("rank_in_day", False)),
    "time_period_summary_daily": (("stat_date", False), ("trip_cnt", True), ("time_period_type", False)),
    "trip_structure_daily": (
        ("stat_date", False), ("trip_cnt", True), ("trip_distance_level", False), ("trip_duration_level", False),
        ("trip_speed_level", False),
    ),
    "trip_efficiency_by_period_daily": (("stat_date", False), ("speed_rank_in_day", False)),
    "trip_complexity_daily": (("stat_date", False),),
    "vehicle_profile_5d": (("rank_by_total_trip_cnt", False),),
    "vehicle_segment_summary_5d": (
        ("vehicle_cnt", True), ("driver_activity_level", False), ("dominant_time_period_5d", False),
    ),
    "vehicle_daily_operating_style": (("stat_date", False), ("rank_by_trip_cnt_in_day", False)),
    "vehicle_road_preference_topn": (("devid", False), ("rank_in_device", False)),
    "vehicle_route_stability_5d": (("top3_pass_ratio_sum", True), ("devid", False)),
    "road_hotspot_feature_daily": (("stat_date", False), ("rank_by_pass_cnt", False)),
    "road_top20_daily": (("stat_date", False), ("rank_by_pass_cnt", False)),
    "road_watchlist_daily": (("stat_date", False), ("watch_score", True), ("road_id", False)),
    "region_hotspot_role_daily": (("stat_date", False), ("rank_by_total_od", False)),
    "region_top20_daily": (("stat_date", False), ("rank_by_total_od", False)),
    "dispatch_focus_grid_daily": (("stat_date", False), ("dispatch_score", True), ("grid_id", False)),
    "region_bias_daily": (("stat_date", False), ("total_od_trip_cnt", True), ("grid_id", False)),
    "abnormal_vehicle_daily_detail": (("stat_date", False), ("devid", False)),
    "abnormal_vehicle_daily_summary": (("stat_date", False),),
    "data_quality_daily": (("stat_date", False),),
}


def mart_order(name: str) -> list[Column]:
    """Sort columns of a mart's stored order."""
    return [_desc(c) if descending else _asc(c) for c, descending in MART_SORT_KEYS[name]]


MART_NAMES = tuple(MART_SORT_KEYS)
# Marts that other marts are made of.
SOURCE_MARTS = (
    "daily_overview", "hourly_trend", "time_period_summary_daily", "vehicle_road_preference_topn",
    "road_hotspot_feature_daily", "region_hotspot_role_daily", "abnormal_vehicle_daily_detail",
)


class MartSet(Mapping):
    """The 23 marts over the seven profiles, each built on first access.

    A mapping from mart name (without the `ads_` prefix) to its DataFrame;
    asking for one mart plans only that mart and the marts it reads.
    """

    def __init__(self, profiles: Mapping[str, DataFrame], cfg: WarehouseConfig = DEFAULT_CONFIG):
        self._profiles = profiles
        self.cfg = cfg
        self._built: dict[str, DataFrame] = {}

    def _build(self, name: str) -> DataFrame:
        cfg = self.cfg
        p = _ProfileAliases(self._profiles)
        builders = {
            "daily_overview": lambda: daily_overview(p["vehicle_day"], p["time_slot"]),
            "daily_growth_compare": lambda: daily_growth_compare(self["daily_overview"]),
            "hourly_trend": lambda: hourly_trend(p["time_slot"]),
            "peak_window_top3_daily": lambda: peak_window_top3_daily(self["hourly_trend"], cfg),
            "time_period_summary_daily": lambda: time_period_summary_daily(p["trip_profile"]),
            "trip_structure_daily": lambda: trip_structure_daily(p["trip_profile"]),
            "trip_efficiency_by_period_daily": lambda: trip_efficiency_by_period_daily(
                self["time_period_summary_daily"]
            ),
            "trip_complexity_daily": lambda: trip_complexity_daily(p["trip_profile"], cfg),
            "vehicle_profile_5d": lambda: vehicle_profile_5d(p["vehicle_5d"]),
            "vehicle_segment_summary_5d": lambda: vehicle_segment_summary_5d(p["vehicle_5d"]),
            "vehicle_daily_operating_style": lambda: vehicle_daily_operating_style(p["vehicle_day"], cfg),
            "vehicle_road_preference_topn": lambda: vehicle_road_preference_topn(p["preference"]),
            "vehicle_route_stability_5d": lambda: vehicle_route_stability_5d(
                self["vehicle_road_preference_topn"], p["vehicle_5d"], cfg
            ),
            "road_hotspot_feature_daily": lambda: road_hotspot_feature_daily(p["road_day"]),
            "road_top20_daily": lambda: road_top20_daily(self["road_hotspot_feature_daily"], cfg),
            "road_watchlist_daily": lambda: road_watchlist_daily(self["road_hotspot_feature_daily"], cfg),
            "region_hotspot_role_daily": lambda: region_hotspot_role_daily(p["grid"]),
            "region_top20_daily": lambda: region_top20_daily(self["region_hotspot_role_daily"], cfg),
            "dispatch_focus_grid_daily": lambda: dispatch_focus_grid_daily(self["region_hotspot_role_daily"], cfg),
            "region_bias_daily": lambda: region_bias_daily(p["grid"]),
            "abnormal_vehicle_daily_detail": lambda: abnormal_vehicle_daily_detail(p["vehicle_day"], cfg),
            "abnormal_vehicle_daily_summary": lambda: abnormal_vehicle_daily_summary(
                self["abnormal_vehicle_daily_detail"]
            ),
            "data_quality_daily": lambda: data_quality_daily(p["trip_profile"], p["vehicle_day"], cfg),
        }
        return builders[name]()

    def read_from(self, written: Mapping[str, DataFrame]) -> None:
        """Let marts that aren't built yet read others from their written copies."""
        self._built.update(written)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in MART_SORT_KEYS:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def __iter__(self):
        return iter(MART_NAMES)

    def __len__(self) -> int:
        return len(MART_NAMES)


class _ProfileAliases:
    """Short names for the profile tables, looked up only when a mart needs one."""

    _NAMES = {
        "trip_profile": "trip_profile",
        "vehicle_day": "vehicle_day_profile",
        "vehicle_5d": "vehicle_5d_profile",
        "preference": "vehicle_road_preference",
        "road_day": "road_day_profile",
        "time_slot": "time_slot_profile",
        "grid": "region_grid_profile",
    }

    def __init__(self, profiles: Mapping[str, DataFrame]):
        self._profiles = profiles

    def __getitem__(self, short: str) -> DataFrame:
        return self._profiles[self._NAMES[short]]

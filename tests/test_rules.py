"""Rules of profiles and marts on rows worked out by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from taxiflow.config import DEFAULT_CONFIG
from taxiflow.functions.columns import tie_average_pct_rank
from taxiflow.operators import lookups, marts, profiles
from taxiflow.plans import jobs
from taxiflow.schemas import RAW_TRIP_SCHEMA

DAY = date(2021, 6, 7)
SMALL = replace(
    DEFAULT_CONFIG, day_trip_cuts=(2, 3, 4), driver_trip_cuts=(2, 3, 4), core_driver_trips=4, period_days=2,
)


def test_growth_compares_with_the_day_before_in_the_table(spark):
    rows = [(date(2021, 6, 9), 245865, 0, 21.5), (DAY, 152553, 0, 20.0), (date(2021, 6, 10), 0, 5, None)]
    overview = spark.createDataFrame(rows, "stat_date date, total_trip_cnt long, active_vehicle_cnt long, global_avg_speed_kmh double")
    found = {r.stat_date.day: r for r in marts.daily_growth_compare(overview).collect()}
    assert found[7].trip_cnt_dod_growth is None and found[9].trip_cnt_dod_growth == 0.6116693870327033
    assert found[9].active_vehicle_dod_growth is None and found[9].speed_dod_change == 1.5
    assert found[10].trip_cnt_dod_growth == -1.0 and found[10].speed_dod_change is None


def test_percentile_rank_averages_ties(spark):
    values = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (1, 5)], "day int, v int")
    ranks = values.select("v", tie_average_pct_rank("v", ["day"]).alias("r")).collect()
    assert sorted((r.v, r.r) for r in ranks) == [(1, 0.25), (2, 0.625), (2, 0.625), (5, 1.0)]


def test_every_abnormality_and_its_limits(spark):
    rows = [
        (1, 0.5, 40.0, False, "high"), (2, 0.49, 40.0, False, "low"), (3, 1.0, 40.1, False, "low"),
        (4, 1.0, None, True, "very_high"), (5, 0.1, 50.0, True, "high"), (6, 1.0, 10.0, True, "normal"),
    ]
    days = spark.createDataFrame(
        rows, "devid long, matched_trip_ratio double, avg_speed_kmh double, night_activity_flag boolean, trip_frequency_level string"
    ).selectExpr("*", "date'2021-06-07' AS stat_date", "9L AS trip_cnt", "0D AS night_trip_ratio", "false AS peak_activity_flag")
    found = {r.devid: (r.abnormal_type, r.abnormal_reason) for r in marts.abnormal_vehicle_daily_detail(days).collect()}
    assert found == {
        2: ("match_quality", "low_match_ratio"),
        3: ("speed_outlier", "high_avg_speed"),
        4: ("night_operation", "night_overactive"),
        5: ("mixed", "low_match_ratio|high_avg_speed|night_overactive"),
    }


@pytest.mark.parametrize(
    ("peak", "forward", "bias", "activity", "reason"),
    [
        (0.5, 0.9, "mainly_forward", "hot", "peak_and_directional"), (0.5, 0.5, "balanced", "hot", "peak_sensitive"),
        (0.4, 0.1, "mainly_backward", "hot", "directional_bias"), (0.4, None, "balanced", "hot", "high_activity"),
        (None, None, "balanced", "normal", "normal_watch"),
    ],
)
def test_watch_reasons_and_score(spark, peak, forward, bias, activity, reason):
    hotspot = spark.createDataFrame(
        [(1, 1, peak, forward, bias, activity), (2, 3, None, None, "balanced", "normal")],
        "road_id long, rank_by_pass_cnt long, peak_pass_ratio double, forward_ratio double, direction_bias string, road_activity_level string",
    ).selectExpr("*", "date'2021-06-07' AS stat_date", "9L AS pass_cnt", "1L AS vehicle_cnt", "1L AS trip_cnt", "'night' AS peak_bias_type")
    first = marts.road_watchlist_daily(hotspot).where("road_id = 1").first()
    assert first.watch_reason == reason
    assert first.watch_score == pytest.approx(0.5 + 0.3 * (peak or 0) + 0.4 * abs((0.5 if forward is None else forward) - 0.5))


def test_vehicle_levels_with_small_cuts(spark):
    """Vehicles 1 to 4 make as many trips a day as their number says, on two days."""
    made = spark.range(1, 5).selectExpr("id AS devid", "explode(sequence(1, 2 * cast(id AS int))) AS n")
    hour = F.expr("CASE WHEN devid = 1 THEN 23 WHEN devid = 2 THEN 8 ELSE 12 END")
    profile = made.select(
        "devid", F.concat("devid", F.lit(":"), "n").alias("trip_id"), F.expr("date_add(date'2021-06-07', n % 2)").alias("stat_date"),
        F.lit(True).alias("has_matched_segments"), F.lit(2.0).alias("trip_distance_km"), F.lit(6.0).alias("trip_duration_min"),
        hour.alias("biz_start_hour"), F.expr("devid = 1").alias("night_trip_flag"), F.expr("devid = 2").alias("morning_peak_trip_flag"),
        F.lit(False).alias("evening_peak_trip_flag"), F.expr("devid = 2").alias("peak_trip_flag"),
        F.expr("CASE devid WHEN 1 THEN 'night' WHEN 2 THEN 'morning_peak' ELSE 'offpeak' END").alias("time_period_type"),
    )
    passes = profile.select("devid", "stat_date", "trip_id", F.lit(7).cast("long").alias("road_id"))
    days = profiles.vehicle_day_profile(profile, passes, SMALL)
    assert {r.devid: r.trip_frequency_level for r in days.collect()} == dict(zip((1, 2, 3, 4), profiles.FREQUENCY_LEVELS, strict=True))
    styles = marts.vehicle_daily_operating_style(days, replace(SMALL, intensive_active_hours=1)).where("stat_date = '2021-06-07'")
    assert [(r.devid, r.operation_style_type) for r in styles.orderBy("rank_by_trip_cnt_in_day").collect()] == [
        (4, "intensive_operation"), (3, "intensive_operation"), (2, "peak_shift"), (1, "night_shift")
    ]
    vehicles = profiles.vehicle_5d_profile(profile, passes, SMALL)
    assert {r.devid for r in lookups.sustained_core_vehicles(vehicles).collect()} == {2, 3, 4}
    assert marts.vehicle_profile_5d(vehicles).where("devid = 1").first().rank_by_total_trip_cnt == 4


def test_trips_on_another_gps_day(spark):
    start = 1623110399  # 2021-06-07 23:59:59 UTC
    rows = [("trips_210608.jld2", 1, start), ("trips_210608.jld2", 1, start + 1), ("trips_210608.jld2", None, start),
            ("trips_210608.jld2", 2, None), ("trips_210607.jld2", 1, start)]
    table = spark.createDataFrame(rows, "source_file string, devid long, gps_start_ts long")
    found = {r.source_file: tuple(r)[2:] for r in lookups.vehicle_gps_day_mismatch(table).collect()}
    assert found == {"trips_210608.jld2": (4, 2, 1, 0.5), "trips_210607.jld2": (1, 0, 0, 0.0)}


def test_heading_counts_of_a_delivery(spark, tmp_path):
    trip = {"source_file": "trips_210607.x", "trip_index": 1, "devid": 7, "route": [1, 2, 3, 4],
            "route_heading": ["forward", "Forward", "backward", "forward"]}
    rows = [tuple(trip.get(f.name) for f in RAW_TRIP_SCHEMA.fields)]
    spark.createDataFrame(rows, RAW_TRIP_SCHEMA).write.parquet(str(tmp_path / "taxi_trips.parquet"))
    assert [tuple(r) for r in jobs.trip_heading_counts(spark, str(tmp_path)).collect()] == [("trips_210607.x:1", 2, 1)]

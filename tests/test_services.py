"""Service tables on hand-worked rows, written outputs, and the duration forecast."""

from __future__ import annotations

import datetime
import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from taxiflow.operators import forecast, services
from taxiflow.plans import jobs, layers
from taxiflow.sources.raw import read_raw_trips


def test_overlapping_trips_and_gaps(spark):
    trips = [("8:00", "8:30"), ("8:20", "8:40"), ("9:00", "9:10")]
    rows = [(1, "2021-06-07", f"2021-06-07 {a}", f"2021-06-07 {b}") for a, b in trips]
    rows += [(2, "2021-06-07", "2021-06-07 8:00", "2021-06-07 8:10"), (2, "2021-06-07", "2021-06-07 8:10", "2021-06-07 8:20"),
             (2, "2021-06-07", "2021-06-07 9:10", "2021-06-07 9:00"), (None, "2021-06-07", "2021-06-07 8:00", "2021-06-07 8:10")]
    business = spark.createDataFrame(rows, "devid long, d string, a string, b string").selectExpr(
        "devid", "CAST(d AS DATE) AS stat_date", "CAST(a AS TIMESTAMP) AS biz_start_time", "CAST(b AS TIMESTAMP) AS biz_end_time")
    found = {r.devid: r for r in services.vehicle_utilization_daily(business).collect()}
    a, b = found[1], found[2]
    assert (a.trip_cnt, a.span_min, a.on_trip_min, a.idle_min, a.idle_gap_cnt, a.longest_idle_min, a.max_parallel_trips) == (3, 70, 50, 20, 1, 20, 2)
    assert (b.trip_cnt, b.on_trip_min, b.idle_gap_cnt, b.longest_idle_min, b.max_parallel_trips, b.utilization_ratio) == (2, 20, 0, 0, 1, 1)
    assert set(found) == {1, 2}


def test_shared_rides_pair_orders_of_like_length(spark):
    a, b = 0.001, 0.011
    trips = [("1", True, "8:00:00", 3.0, a, b), ("2", True, "8:04:59", 9.0, a, b), ("3", True, "8:01:00", 8.0, a, b),
             ("4", True, "8:02:00", 2.5, a, b), ("5", True, "8:03:00", 1.0, a, b), ("6", True, "8:10:00", 1.0, a, b),
             ("7", True, "8:03:00", 1.0, b, a), ("8", False, "8:03:00", 1.0, b, a), ("9", True, "8:03:00", 1.0, None, a),
             ("10", True, None, 1.0, b, a), ("11", True, "8:03:00", None, b, a), ("12", True, "9:00:00", 2.0, b, b), ("13", True, "9:00:00", 2.0, b, b)]
    rows = spark.createDataFrame([(i, ok, s and f"2021-06-07 {s}", km, p, q) for i, ok, s, km, p, q in trips],
                                 "trip_id string, is_valid_trip boolean, s string, trip_distance_km double, pickup_lon double, dropoff_lon double")
    table = rows.selectExpr("*", "DATE'2021-06-07' AS stat_date", "CAST(s AS TIMESTAMP) AS biz_start_time", "0.0D AS pickup_lat", "0.0D AS dropoff_lat")
    found = services.trip_share_candidates(table)
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("0_0", "1_0", "2", "3", 239, 8.0), ("0_0", "1_0", "1", "4", 120, 2.5), ("1_0", "1_0", "12", "13", 0, 2.0)}
    assert services.trip_share_candidates(table.limit(0)).count() == 0


def test_areas_around_peaks_and_along_a_long_chain(spark):
    cells = {(0, 0): 5, (1, 0): 3, (2, 0): 4, (3, 0): 1, (10, 0): 2, (10, 1): 2} | {(i, 50): 100 + i for i in range(100, 140)}
    events = spark.createDataFrame([(x, y, n) for (x, y), n in cells.items()], "grid_x long, grid_y long, n int")
    found = {r.grid_id: r for r in services.demand_areas(events.select("grid_x", "grid_y", F.explode(F.expr("sequence(1, n)")))).collect()}
    areas = {name: r.area_id for name, r in found.items()}
    assert [areas[f"{i}_0"] for i in range(4)] == ["0_0", "0_0", "2_0", "2_0"]
    assert areas["10_1"] == areas["10_0"] == "10_0"  # a tie goes to the smaller cell
    assert {areas[f"{i}_50"] for i in range(100, 140)} == {"139_50"} and found["100_50"].area_cell_cnt == 40
    assert found["1_0"].area_od_trip_cnt == 8


def test_positions_at_full_minutes(spark):
    points = [(0, 30, 114.00, 22.50), (1, 90, 114.02, 22.50), (2, 90, 0.0, 0.0), (3, 300, 115.0, 23.0), (4, 330, 115.0, 23.0)]
    rows = [("t", "trips_210607.jld2", 7, i, t, x, y, True) for i, t, x, y in points] + [("t", "trips_210607.jld2", 7, 9, 60, 1.0, 1.0, False)]
    table = spark.createDataFrame(rows, "trip_id string, source_file string, devid long, point_index int, tms long, lon double, lat double, point_is_valid boolean")
    found = services.trip_replay_minutes(table).select(F.unix_seconds("biz_minute"), "lon", "lat").collect()
    assert [(t + 8 * 3600, round(x, 9), round(y, 9)) for t, x, y in sorted(found)] == [(60, 114.01, 22.5), (300, 115.0, 23.0)]


def test_lengths_of_lines(spark):
    degree = 6371.0 * math.pi / 180
    texts = {"LINESTRING (0 0, 0 1)": degree, " linestring(0  0 ,\n0 1,0 0)": 2 * degree, "LINESTRING (5 5, 5 5)": 0.0, "LINESTRING (1 2)": None,
             "LINESTRING EMPTY": None, "": None, "LINESTRING (0 0, 0 1) x": None, "LINESTRING Z (0 0 0, 0 1 0)": None, "LINESTRING (0 0, 0 nan)": None,
             "LINESTRING (-1e0 +.0, -1.0 1.)": degree, "LINESTRING (" + "0 0, " * 20_000 + "0 1)": degree}
    found = spark.createDataFrame([(t,) for t in texts], "wkt string").select("wkt", services.line_length_km("wkt").alias("km")).collect()
    assert {r.wkt: r.km and round(r.km, 9) for r in found} == {t: km and round(km, 9) for t, km in texts.items()}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


WRITTEN = ["trips_clean", "gps_points_clean", "route_edges_clean", "route_geometries_clean", "matched_segments_clean", "trip_profile",
           "vehicle_day_profile", "vehicle_5d_profile", "vehicle_road_preference", "road_day_profile", "time_slot_profile",
           "region_grid_profile", "daily_overview"]


def test_queries_leave_their_tables_and_reports(spark, small):
    root = jobs._output_root(spark, small, "tables")
    for name in WRITTEN:
        rows = getattr(jobs, name)(spark, small).count()
        assert spark.read.parquet(f"{root}/{name}").count() == rows > 0, name
    assert jobs.cleaning_report(spark, small).count() == spark.read.json(f"{root}/reports/cleaning_report").count() > 0
    built = jobs._output_root(spark, small, "trips")
    for name in ("row_count_checks", "profile_checks", "mart_checks"):
        assert getattr(jobs, name)(spark, small).count() == spark.read.json(f"{built}/reports/{name}").count() > 0


def test_service_layer_replaces_its_tables_but_not_by_nothing(spark, small, tmp_path):
    raw = read_raw_trips(spark, os.path.join(small, "taxi_trips.parquet"))
    first = {r.table_name: r.row_count for r in layers.build_service_layer(spark, raw, str(tmp_path)).collect()}
    assert len(first) == 7 and first["od_flow_daily"] == jobs.od_flow_daily(spark, small).count()
    assert {r.table_name: r.row_count for r in layers.build_service_layer(spark, raw, str(tmp_path)).collect()} == first
    with pytest.raises(ValueError, match="no trip records"):
        layers.build_service_layer(spark, raw.limit(0), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/demand_areas").count() == first["demand_areas"]


def test_forecast_beats_the_median_and_its_model_can_be_used_later(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    found = jobs.trip_duration_forecast(spark, folder).collect()
    usable = forecast.usable_trips(jobs._chain(spark, folder, jobs.PASSES).rows).collect()
    last = max(r.stat_date for r in usable)
    known = sorted(r.trip_duration_min for r in usable if r.stat_date < last)
    assert {r.trip_id for r in found} == {r.trip_id for r in usable if r.stat_date == last} and len(known) >= 500
    median = known[len(known) // 2]
    error = sum(abs(r.predicted_duration_min - r.actual_duration_min) for r in found)
    assert error < 0.8 * sum(abs(median - r.actual_duration_min) for r in found)
    model = PipelineModel.load(jobs._output_root(spark, folder, "models") + "/trip_duration")
    trips = spark.createDataFrame(usable[:3])
    assert forecast.predict_durations(trips, model, 0.1, 999.0).where("predicted_duration_min > 0").count() == 3
    day = trips.withColumn("stat_date", F.lit(datetime.date(2021, 6, 7)))
    assert forecast.forecast_last_day(day, str(tmp_path / "a")).count() == 0
    two = day.limit(1).unionByName(day.withColumn("stat_date", F.lit(datetime.date(2021, 6, 8))))
    assert forecast.forecast_last_day(two, str(tmp_path / "b")).where("predicted_duration_min > 0").count() == 3


def test_pickup_forecast_beats_one_constant(spark, data_root, tmp_path):
    found = jobs.pickup_demand_forecast(spark, os.path.join(data_root, "sf0.1")).collect()
    pickups = jobs.od_grid_events(spark, os.path.join(data_root, "sf0.1")).where("event_type = 'pickup'")
    last = pickups.agg(F.max("stat_date")).first()[0]
    earlier = pickups.where(F.col("stat_date") < last)
    days = earlier.select("stat_date").distinct().count()
    assert len(found) == 24 * earlier.select("grid_x", "grid_y").distinct().count()
    constant = earlier.count() / days / len(found)
    squares = [((r.predicted_trip_cnt - r.actual_trip_cnt) ** 2, (constant - r.actual_trip_cnt) ** 2) for r in found]
    assert sum(a for a, _ in squares) < sum(b for _, b in squares)
    day = spark.createDataFrame([(datetime.date(2021, 6, 7), "1_1", 5)], "stat_date date, grid_id string, biz_hour int")
    assert forecast.forecast_last_day_pickups(day, str(tmp_path / "one")).count() == 0
    assert forecast.forecast_last_day_pickups(day.limit(0), str(tmp_path / "none")).count() == 0
    next_day = day.withColumn("stat_date", F.lit(datetime.date(2021, 6, 8))).unionByName(day)
    rows = {r.biz_hour: (r.actual_trip_cnt, r.predicted_trip_cnt) for r in forecast.forecast_last_day_pickups(next_day, str(tmp_path / "two")).collect()}
    assert len(rows) == 24 and rows[5] == (1, 1.0) and rows[6] == (0, 0.0)

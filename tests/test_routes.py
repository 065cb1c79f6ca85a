"""Detours, stops, fleet balance and fastest ways on hand-worked and random rows."""

from __future__ import annotations

import random
import statistics

import pytest

from taxiflow.operators import routes, services

TRIP = "trip_id string, is_valid_trip boolean, trip_distance_km double, pickup_lon double, dropoff_lon double, pickup_lat double, dropoff_lat double"


def _detours(spark, rows):
    trips = spark.createDataFrame([(str(i), ok, km, a, b, 0.001, 0.001) for i, (ok, km, a, b) in enumerate(rows)], TRIP)
    found = routes.trip_detours(trips.selectExpr("*", "7L AS devid", "DATE'2021-06-07' AS stat_date"))
    return {int(r.trip_id): (r.peer_trip_cnt, r.usual_distance_km, r.detour_ratio) for r in found.collect()}


def test_usual_distance_leaves_the_trip_itself_out(spark):
    there, back = (0.001, 0.011), (0.011, 0.001)
    found = _detours(spark, [(True, 4.0, *there), (True, 5.0, *there), (True, 9.0, *there), (True, 2.0, *back),
                             (False, 1.0, *there), (True, 0.0, *there), (True, 1.0, None, 0.011)])
    assert found == {0: (2, 7.0, 4 / 7), 1: (2, 6.5, 5 / 6.5), 2: (2, 4.5, 2.0), 3: (0, None, None)}


@pytest.mark.parametrize("count", [2, 3, 4, 7, 60, 61])
def test_usual_distance_equals_the_median_of_the_others(spark, count):
    rng = random.Random(count)
    km = [rng.choice([1.0, 1.001, 1.002, 1.5, 2.0, rng.uniform(1, 2)]) for _ in range(count)]
    found = _detours(spark, [(True, d, 0.001, 0.001) for d in km])
    for i in range(count):
        assert found[i][:2] == (count - 1, pytest.approx(statistics.median(km[:i] + km[i + 1 :]), rel=1e-12))


def test_stops_go_on_after_each_other_and_end_at_gaps(spark):
    near, far = 114.0005, 114.01  # 51 m and 1 km from 114.0
    points = [(0, far), (10, 114.0), (10, 0.0), (50, near), (75, 114.0), (90, far), (120, far), (149, far), (400, 114.0), (580, near), (761, near)]
    t, lon = [float(p[0]) for p in points], [p[1] for p in points]
    rows = [("a", "trips_210607.jld2", None, lon, [22.5] * len(t), t), ("b", "trips_210607.jld2", 1, [], [], []),
            ("c", "trips_210607.jld2", 2, [114.0, 114.0, 114.0], [22.5, float("nan"), 22.5], [100.0, 50.0, 40.0])]
    norm = spark.createDataFrame(rows, "trip_id string, source_file string, devid long, lon array<double>, lat array<double>, tms array<double>")
    found = services.trip_stops(norm).selectExpr("trip_id", "stop_index", "unix_seconds(biz_start_time) + 28800 AS t", "duration_s", "point_cnt", "devid").collect()
    # The run from 90 s lasts 59 s only; 761 s comes 181 s after the point before.
    assert sorted(tuple(r) for r in found) == [("a", 0, 10, 65, 3, None), ("a", 1, 400, 180, 2, None), ("c", 0, 40, 60, 2, 2)]


def test_freed_vehicles_and_their_next_orders(spark):
    a, b = 0.001, 0.011  # cells 0_0 and 1_0
    trips = [("1", 5, "8:00", "8:30", a, b), ("2", 5, "8:30", "8:40", b, a), ("3", 5, "8:30", "9:10", a, a), ("4", None, "8:00", "8:10", a, b),
             ("5", 5, "9:40", "9:50", None, b), ("6", 5, "9:00", "9:00", a, a), ("7", 6, "9:30", "9:40", b, b)]
    table = spark.createDataFrame([(i, v, f"2021-06-07 {s}", f"2021-06-07 {e}", p, q) for i, v, s, e, p, q in trips],
                                  "trip_id string, devid long, s string, e string, pickup_lon double, dropoff_lon double").selectExpr(
        "*", "DATE'2021-06-07' AS stat_date", "CAST(s AS TIMESTAMP) AS biz_start_time", "CAST(e AS TIMESTAMP) AS biz_end_time",
        "hour(s) AS biz_start_hour", "hour(e) AS biz_end_hour", "0.0D AS pickup_lat", "0.0D AS dropoff_lat")
    areas = spark.createDataFrame([("0_0", "A"), ("1_0", "B")], "grid_id string, area_id string")
    found = {(r[0], r[2]): tuple(r)[3:] for r in services.area_fleet_balance_hourly(table, areas).collect()}
    assert found == {
        ("A", 8): (3, 1, -2, 1, 60.0, 0.0),  # trip 2 ends 8:40, and the next order has no place
        ("A", 9): (0, 1, 1, 1, 30.0, 0.0),
        ("B", 8): (1, 2, 1, 1, 0.0, 1.0),  # of two orders at 8:30 the smaller trip_id counts; no vehicle, no next order
        ("B", 9): (1, 2, 1, 0, None, None),
    }


def test_leg_times_are_lower_medians_of_neighbouring_segments(spark):
    rows = [("a", 0, 1, 0, True), ("a", 1, 2, 30, True), ("a", 2, 2, 40, True), ("a", 3, 3, 45, False), ("a", 4, 1, 50, True), ("a", 5, 2, 60, True),
            ("b", 0, 1, 0, True), ("b", 1, None, 5, True), ("b", 2, 2, 9, True), ("b", 3, 1, 190, True), ("b", 4, 2, 190, True)]
    table = spark.createDataFrame(rows, "trip_id string, segment_index int, road_id long, match_ts long, segment_is_valid boolean")
    assert [tuple(r) for r in routes.road_leg_times(table).collect()] == [(1, 2, 10, 2)]


@pytest.mark.parametrize("block", [15, 1000])
def test_fastest_ways_equal_repeated_relaxation(spark, monkeypatch, block):
    monkeypatch.setattr(routes, "ROADS_PER_BLOCK", block)
    rng = random.Random(3)
    legs = {(a, b): rng.randint(1, 5) for a in range(60) for b in (a + 1, a - 3, rng.randrange(60)) if 0 <= b < 60 and b != a} | {(70, 71): 4, (3, 80): 1}
    stands = [("x", 5), ("b", 40), ("a", 40), ("c", 90)]
    best = {5: (0, "x"), 40: (0, "a"), 90: (0, "c")}
    for _ in range(100):
        for (a, b), s in legs.items():
            if a in best:
                best[b] = min(best.get(b, (10**9, "")), (best[a][0] + s, best[a][1]))
    found = {r.road_id: r for r in routes.fastest_routes(
        spark.createDataFrame([(*k, s) for k, s in legs.items()], "from_road_id long, to_road_id long, leg_s long"),
        spark.createDataFrame(stands, "area_id string, road_id long")).collect()}
    assert {road: (r.drive_s, r.area_id) for road, r in found.items()} == best
    for road, r in found.items():
        if r.drive_s == 0:
            assert r.prev_road_id is None
        else:
            before = found[r.prev_road_id]
            assert (before.drive_s + legs[r.prev_road_id, road], before.area_id) == (r.drive_s, r.area_id)


def test_no_legs_and_no_stands(spark):
    legs = spark.createDataFrame([], "from_road_id long, to_road_id long, leg_s long")
    stands = spark.createDataFrame([("a", 1)], "area_id string, road_id long")
    assert [tuple(r) for r in routes.fastest_routes(legs, stands).collect()] == [(1, "a", 0, None)]
    assert routes.fastest_routes(legs, stands.limit(0)).count() == 0

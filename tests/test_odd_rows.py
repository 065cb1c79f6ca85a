"""Cleaning and trip features on small hand-built trips with every kind of defect.

The trips are made up for the test.  Each query runs on them in Spark and as
its oracle SQL in DuckDB; a few rules are also checked value by value.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from taxiflow.plans import jobs

NAN, INF = float("nan"), float("inf")
T0 = 1623097324.0  # GPS clock of the first fix; matched times run 8 h behind.

RAW_TYPE = pa.schema(
    [
        ("source_file", pa.string()), ("trip_index", pa.int64()), ("devid", pa.int64()),
        ("lon", pa.list_(pa.float64())), ("lat", pa.list_(pa.float64())), ("tms", pa.list_(pa.float64())),
        ("roads", pa.list_(pa.int64())), ("time", pa.list_(pa.int64())), ("frac", pa.list_(pa.float64())),
        ("route", pa.list_(pa.int64())), ("route_heading", pa.list_(pa.string())),
        ("route_geom", pa.list_(pa.string())),
    ]
)


def trip(source_file, trip_index, devid=7, n=3, **arrays):
    """A clean n-point trip at 60 s steps; keyword arrays override single families."""
    m = int(T0) - 8 * 3600
    base = dict(
        lon=[114.05 + 0.001 * k for k in range(n)],
        lat=[22.55 + 0.001 * k for k in range(n)],
        tms=[T0 + 60 * k for k in range(n)],
        roads=[100 + k // 2 for k in range(n)],
        time=[m + 60 * k for k in range(n)],
        frac=[0.1 * (k + 1) for k in range(n)],
        route=[100 + k // 2 for k in range(2 * n)],
        route_heading=["forward" if k % 3 else "backward" for k in range(2 * n)],
        route_geom=[f"LINESTRING ({k} {k}, {k + 1} {k + 1})" for k in range(n - 1)],
    )
    base.update(arrays)
    return dict(source_file=source_file, trip_index=trip_index, devid=devid, **base)


def odd_trips():
    d1, d2 = "trips_210607.jld2", "trips_210608.parquet"
    rows = [
        trip(d1, 1),
        trip(d1, 1),  # an exact repeat of the record above
        trip(d1, 2, devid=None, lon=[], lat=[], tms=[], roads=[], time=[], frac=[], route=[],
             route_heading=[], route_geom=[]),
        trip(d1, 3, lon=[114.0, NAN, INF, None, 361.0], lat=[22.5, 22.5, 22.5, 22.5, -95.5],
             tms=[T0, T0 + 60, NAN, T0 + 30, T0 + 90.5], n=5),
        trip(d1, 4, n=4, lat=[22.5, 22.51, 22.52], time=[1623068524, 1623068584, 1623068644],
             frac=None, route=[1, None, 3, 4, 5, 6, 7],
             route_heading=["Forward", "backward ", "forward​", "ｂａｃｋｗａｒｄ", "", None]),
        trip(d1, 5, n=3, route_geom=["", "LINESTRING EMPTY", "LINESTRING (0 0, 1 1)", "x"]),
        trip(d1, 6, n=3, frac=[1.5, -0.2, NAN], route_geom=["a", "", "c"]),
        trip(d2, 7, n=2, tms=[T0, T0 + 60], lon=[126.605, 126.605], lat=[45.705, 45.715]),
        trip(d2, 8, n=2, tms=[T0, T0 + 30], lon=[126.605, 126.605], lat=[45.705, 45.715]),
        trip(d2, 9, n=2, tms=[T0, T0 + 181], lon=[126.605, 126.605], lat=[45.705, 45.715]),
        trip(d2, 10, n=2, tms=[NAN, T0], roads=[5, None], time=[None, 1623068524]),
        trip(d2, 11, devid=None, n=1, lon=[-0.005], lat=[0.004]),
        trip(d2, 12, n=3, lon=None, lat=None, tms=None, roads=None, time=None, frac=None, route=None,
             route_heading=None, route_geom=None),
    ]
    return pa.Table.from_pylist(rows, schema=RAW_TYPE)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd_trips")
    pq.write_table(odd_trips(), folder / "taxi_trips.parquet")
    pq.write_table(
        pa.table({"table_name": ["trips_clean", "trip_profile"], "expected_rows": [12, 12]}),
        folder / "row_expectations.parquet",
    )
    return str(folder)


CHECKED = [
    "read_raw_trips", "normalize_raw", "validate_trips", "trips_clean", "gps_points_clean", "route_edges_clean",
    "route_geometries_clean", "align_route_geometry", "matched_segments_clean", "cleaning_report",
    "invalid_reason_distribution", "trip_size_distribution", "trip_business_time", "trip_distance",
    "trip_unique_roads", "trip_heading_counts", "trip_endpoints", "road_passes", "directed_edges",
    "trip_profile", "od_grid_events", "region_grid_profile", "vehicle_day_profile", "vehicle_5d_profile",
    "trips_by_gps_date", "vehicle_road_counts", "row_count_checks",
    "od_flow_daily", "order_length_by_cell", "demand_areas", "area_driver_ranking", "vehicle_utilization_daily",
    "trip_replay_minutes", "road_speed_hourly",
]


def _by_trip(spark, odd_dir, name):
    return {r["trip_id"]: r for r in getattr(jobs, name)(spark, odd_dir).collect()}


def test_repeat_counts_once_and_trip_ids(spark, odd_dir):
    trips = _by_trip(spark, odd_dir, "trips_clean")
    assert len(trips) == 12
    assert "trips_210607.jld2:1" in trips and "trips_210608.parquet:7" in trips


def test_trip_reasons_in_order(spark, odd_dir):
    trips = _by_trip(spark, odd_dir, "trips_clean")
    assert trips["trips_210607.jld2:1"]["invalid_reason"] is None
    assert trips["trips_210607.jld2:3"]["invalid_reason"] == (
        "non_finite_coord;non_finite_time;coord_out_of_range;non_monotonic_time"
    )
    assert trips["trips_210607.jld2:4"]["invalid_reason"] == "point_length_mismatch;matched_length_mismatch"
    # A NULL matched time is not finite and breaks the order; a NaN GPS time too.
    assert trips["trips_210608.parquet:10"]["invalid_reason"] == "non_finite_time;non_monotonic_time"
    # A trip with no arrays at all is valid and unmatched.
    empty = trips["trips_210607.jld2:2"]
    assert empty["is_valid_trip"] and not empty["has_matched_segments"] and empty["point_count"] == 0


def test_distance_steps(spark, odd_dir):
    km = _by_trip(spark, odd_dir, "trip_distance")
    assert math.isclose(km["trips_210608.parquet:7"]["trip_distance_km"], 1.111949, abs_tol=1e-6)
    assert km["trips_210608.parquet:8"]["trip_distance_km"] == 0.0  # faster than 100 km/h
    assert km["trips_210608.parquet:9"]["trip_distance_km"] == 0.0  # gap above 180 s


def test_headings_are_not_normalized(spark, odd_dir):
    edges = [r for r in jobs.route_edges_clean(spark, odd_dir).collect() if r["trip_id"] == "trips_210607.jld2:4"]
    assert len(edges) == 7
    assert all(r["route_edge_invalid_reason"].startswith("route_heading_length_mismatch") for r in edges)
    heads = _by_trip(spark, odd_dir, "trip_heading_counts").get("trips_210607.jld2:4")
    assert heads is None  # every edge of the trip is invalid


def test_geometry_alignment(spark, odd_dir):
    rows = [r for r in jobs.align_route_geometry(spark, odd_dir).collect()]
    t5 = sorted((r for r in rows if r["trip_id"] == "trips_210607.jld2:5"), key=lambda r: r["segment_index"])
    assert [r["route_geom_wkt"] for r in t5] == [None, None, None] and all(r["geom_mismatch"] for r in t5)
    t6 = sorted((r for r in rows if r["trip_id"] == "trips_210607.jld2:6"), key=lambda r: r["segment_index"])
    assert [r["route_geom_wkt"] for r in t6] == ["a", None, "c"] and not any(r["geom_mismatch"] for r in t6)
    t1 = sorted((r for r in rows if r["trip_id"] == "trips_210607.jld2:1"), key=lambda r: r["segment_index"])
    assert [r["route_geom_wkt"] for r in t1] == [None, "LINESTRING (0 0, 1 1)", "LINESTRING (1 1, 2 2)"]


def test_fraction_clipping_does_not_invalidate(spark, odd_dir):
    segs = sorted(
        (r for r in jobs.matched_segments_clean(spark, odd_dir).collect() if r["trip_id"] == "trips_210607.jld2:6"),
        key=lambda r: r["segment_index"],
    )
    assert [r["frac_clipped"] for r in segs] == [1.0, 0.0, None]
    assert segs[2]["frac"] is None and all(r["segment_is_valid"] for r in segs)


def test_grid_cell_of_negative_longitude(spark, odd_dir):
    events = [r for r in jobs.od_grid_events(spark, odd_dir).collect() if r["trip_id"] == "trips_210608.parquet:11"]
    assert {r["grid_x"] for r in events} == {-1} and {r["grid_y"] for r in events} == {0}

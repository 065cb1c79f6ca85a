"""Physical plans: no Python evaluation, no arrays copied into flattened rows, pruned scans."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from taxiflow.functions import ranking
from taxiflow.operators import clean, trips
from taxiflow.plans import jobs, late, layers
from taxiflow.plans.warehouse import ProfileChain, TripWarehouse
from taxiflow.sources import layers as tables
from taxiflow.sources.raw import read_raw_trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _columns_read(plan: str) -> list[set[str]]:
    """Columns of every scan that reads some."""
    return [{c.split("#")[0].strip() for c in read.split(",")} for read in re.findall(r"FileScan parquet \[([^\]]+)\]", plan)]


@pytest.fixture(autouse=True)
def unwritten(monkeypatch):
    """Plans of what jobs write, not of reading it back."""
    monkeypatch.setattr(jobs, "_saved", lambda spark, data_dir, name, table: table)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["trip_profile", "daily_overview", "dispatch_focus_grid_daily", "trip_complexity_daily"])
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


ARRAYS = {"lon", "lat", "tms", "roads", "time", "frac", "route", "route_heading", "route_geom"}


@pytest.mark.parametrize("name", ["gps_points_clean", "matched_segments_clean", "route_edges_clean"])
def test_flattening_keeps_only_scalars_beside_the_explode(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir))
    generate = [line for line in plan.splitlines() if "Generate posexplode" in line]
    assert len(generate) == 1
    passed_through = re.search(r"posexplode\([^)]*\), \[([^\]]*)\]", generate[0]).group(1)
    names = {attr.strip().split("#")[0] for attr in passed_through.split(",")}
    assert not names & ARRAYS


def test_profiles_from_written_clean_tables_skip_geometries(spark, data_dir, tmp_path):
    root = str(tmp_path / "warehouse")
    raw = read_raw_trips(spark, os.path.join(data_dir, "taxi_trips.parquet"))
    layers.build_clean_layer(spark, raw, root)
    c = layers.read_clean_layer(spark, root)
    chain = ProfileChain(c["trips_clean"], c["gps_points_clean"], c["matched_segments_clean"], c["route_edges_clean"])
    plan = _plan(chain.trip_profile)
    assert "route_geometries_clean" not in plan
    assert "route_geom_wkt" not in plan


def test_flags_reach_the_scan_as_pushed_filters(spark, tmp_path):
    rows = spark.range(10).selectExpr("id AS trip_id", "id % 2 = 0 AS segment_is_valid", "id AS road_id")
    rows.write.parquet(str(tmp_path / "segments"))
    from taxiflow.operators.trips import trip_unique_roads

    plan = _plan(trip_unique_roads(spark.read.parquet(str(tmp_path / "segments"))))
    assert "PushedFilters: [IsNotNull(segment_is_valid), EqualTo(segment_is_valid,true), IsNotNull(road_id)]" in plan


@pytest.mark.parametrize("name", ["trip_distance", "trip_profile", "daily_overview", "validate_trips", "road_day_profile"])
def test_geometry_texts_are_never_shuffled(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir))
    moved = [line for line in plan.splitlines() if "Exchange" in line or "HashAggregate" in line or "Generate" in line]
    assert moved and not any("route_geom#" in line for line in moved)


def test_gps_measures_read_gps_arrays_only(spark, data_dir):
    plan = _plan(jobs.trip_distance(spark, data_dir))
    assert _columns_read(plan) == [{"source_file", "trip_index", "devid", "lon", "lat", "tms", "time"}]


@pytest.mark.parametrize(("name", "arrays"), [
    ("region_grid_profile", {"lon", "lat", "tms", "time"}), ("trip_structure_daily", {"lon", "lat", "tms", "time"}),
    ("road_day_direction", {"route", "route_heading"}), ("trip_business_time", {"tms", "time"}), ("trips_by_gps_date", {"tms"}),
    ("hourly_trend", ARRAYS - {"route", "route_heading"}),
])
def test_queries_read_only_the_arrays_they_need(spark, data_dir, name, arrays):
    plan = _plan(getattr(jobs, name)(spark, data_dir))
    read = [columns & ARRAYS for columns in _columns_read(plan)]
    assert arrays in read and all(columns <= arrays for columns in read)


def test_trip_profile_is_one_scan_without_joins(spark, data_dir):
    plan = _plan(jobs.trip_profile(spark, data_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan and plan.count("Exchange") == 1


def test_ranks_across_blocks_equal_a_plain_sort(spark, monkeypatch):
    monkeypatch.setattr(ranking, "IDS_PER_BLOCK", 4)
    rows = [(i, i % 3, i * 7 % 5) for i in range(60)] + [(None, 0, 2), (None, 1, None)]
    ranked = ranking.with_rank(spark.createDataFrame(rows, "id long, day long, trips long"), "trips", "id", "pos", ["day"])
    expected, seen = {}, {}
    for i, day, trips in sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0] is None, r[0])):
        seen[day] = seen.get(day, 0) + 1
        expected[day, i] = seen[day]
    assert {(r.day, r.id): r.pos for r in ranked.collect()} == expected


def test_vehicle_queries_are_built_without_running_a_job(spark, data_dir):
    spark.sparkContext.setJobGroup("building", "building vehicle queries")
    jobs.driver_level_counts(spark, data_dir)
    jobs.vehicle_profile_5d(spark, data_dir)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")


def test_labels_are_put_together_only_where_a_flag_is_true(spark):
    rows = spark.createDataFrame([(True, None), (False, True), (None, False), (True, True)], "a boolean, b boolean")
    joined = rows.select(clean.join_reasons([(rows.a, "x"), (rows.b, "y")]).alias("r"),
                         F.expr(clean.join_reasons_sql([("a", "x"), ("b", "y")])).alias("s"))
    assert [tuple(r) for r in joined.collect()] == [("x", "x"), ("y", "y"), (None, None), ("x;y", "x;y")]
    assert _plan(joined).count("CASE WHEN (a") >= 2


def test_reasons_found_once_are_not_looked_for_again(spark, data_dir, tmp_path):
    wh = TripWarehouse(read_raw_trips(spark, os.path.join(data_dir, "taxi_trips.parquet")))
    clean.with_trip_reasons(wh.normalized).write.parquet(str(tmp_path / "staged"))
    found = clean.validate_trips(spark.read.parquet(str(tmp_path / "staged")))
    assert _columns_read(_plan(found)) == [{"trip_id", "trip_reasons"}]
    assert sorted(found.collect(), key=str) == sorted(wh.validity.collect(), key=str)


def test_infinite_and_missing_values_are_found_without_a_function_per_element(spark):
    checks = dict(clean.TRIP_CHECKS_SQL)
    values = {"nan": [1.0, float("nan")], "inf": [float("inf")], "low": [-float("inf"), 2.0], "fine": [1.0, -2.0], "none": []}
    rows = spark.createDataFrame([(k, v) for k, v in values.items()], "name string, lon array<double>").withColumn("lat", F.col("lon"))
    bad = rows.where(checks[clean.NON_FINITE_COORD])
    assert {r.name for r in bad.select("name").collect()} == {"nan", "inf", "low"}
    assert "lambda" not in _plan(bad)


def test_records_are_shuffled_once_before_they_are_staged(spark, data_dir, tmp_path, monkeypatch):
    staged = {}

    def write(df, root, name, **options):
        staged[name] = _plan(df)
        raise InterruptedError

    monkeypatch.setattr(layers, "write_table", write)
    with pytest.raises(InterruptedError):
        layers.build_clean_layer(spark, read_raw_trips(spark, os.path.join(data_dir, "taxi_trips.parquet")), str(tmp_path))
    assert staged["_stage/normalized"].count("Exchange") == 1


def test_route_edges_are_dated_without_being_shuffled(spark, tmp_path):
    edges = spark.range(100).selectExpr("'f' || id % 2 AS source_file", "'t' || id AS trip_id", "id AS route_index", "id AS route_road_id",
                                        "'forward' AS route_heading", "true AS route_edge_is_valid")
    edges.write.parquet(str(tmp_path / "edges"))
    business = spark.createDataFrame([(f"t{i}", f"f{i % 2}", f"2021-06-0{i % 2 + 7}") for i in range(100)], "trip_id string, source_file string, stat_date string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both tables were large
    try:
        dated = trips.directed_edges(spark.read.parquet(str(tmp_path / "edges")), business)
        assert "hashpartitioning(trip_id" not in _plan(dated) and "SortMergeJoin" not in _plan(dated)
        assert {(r.trip_id, r.stat_date) for r in dated.collect()} == {(f"t{i}", f"2021-06-0{i % 2 + 7}") for i in range(100)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_keys_of_a_late_delivery_are_broadcast_whatever_they_came_from(spark, tmp_path):
    wide = spark.range(2000).selectExpr("id % 5 AS devid", *[f"sha2(id || '{i}', 512) AS c{i}" for i in range(4)])
    wide.write.parquet(str(tmp_path / "wide"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")
    try:
        keys = late._Load(spark, str(tmp_path), "one", late.DEFAULT_CONFIG).keys("vehicles", spark.read.parquet(str(tmp_path / "wide")).select("devid"))
        joined = late._having(spark.read.parquet(str(tmp_path / "wide")), keys)
        assert keys.count() == 5 and "BroadcastHashJoin" in _plan(joined)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_rows_are_not_sorted_to_be_written_into_folders(spark, tmp_path, monkeypatch):
    spark.sql("CREATE TABLE by_day (n BIGINT, day INT) USING parquet PARTITIONED BY (day)")
    plans = []

    def write(df, *args, **options):
        plans.append(spark.sql("EXPLAIN INSERT INTO by_day SELECT id, CAST(id % 40 AS INT) FROM range(4000)").first()[0])
        return tables.write_table(df, *args, **options)

    monkeypatch.setattr(layers, "write_table", write)
    monkeypatch.setattr(tables, "OPEN_FILES", 3)  # fewer than there are days: the rest is sorted
    days = spark.range(4000, numPartitions=2).selectExpr("id AS n", "nullif(id % 40, 0) AS day")
    layers.write_tables({"one": days, "two": days}, str(tmp_path), partition_by={"one": ("day",)})
    assert len(plans) == 2 and not any("Sort [" in plan for plan in plans)
    assert spark.conf.get(tables.OPEN_FILES_SETTING) == "0"
    assert sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "one")).select("n", "day").where("n > 0").collect() if r.day) == [
        (i, i % 40) for i in range(4000) if i % 40]
    assert spark.read.parquet(str(tmp_path / "one")).where("day IS NULL").count() == 100
    spark.sql("DROP TABLE by_day")

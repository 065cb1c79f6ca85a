"""The written warehouse: layer handover, counts, reruns and previews on the smallest data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from taxiflow.operators.marts import MART_NAMES
from taxiflow.plans import jobs, layers
from taxiflow.sources.raw import read_raw_trips
from taxiflow.plans.warehouse import ProfileChain, TripWarehouse, marts_of
from tests.frames import differences, spark_rows


@pytest.fixture(scope="module")
def built(spark, data_root, tmp_path_factory):
    data_dir = os.path.join(data_root, "sf0.001")
    root = str(tmp_path_factory.mktemp("warehouse"))
    raw = read_raw_trips(spark, os.path.join(data_dir, "taxi_trips.parquet"))
    expectations = spark.read.parquet(os.path.join(data_dir, "row_expectations.parquet"))
    first = {(r["layer"], r["table_name"]): r["row_count"]
             for r in layers.rebuild_warehouse(spark, raw, root, expectations).collect()}
    return data_dir, root, raw, expectations, first


def test_counts_match_the_lazy_queries(spark, built):
    data_dir, root, raw, _, counts = built
    wh = TripWarehouse(raw)
    chain = ProfileChain.over(wh)
    assert counts[("clean", "trips_clean")] == wh.trips_clean.count()
    assert counts[("clean", "gps_points_clean")] == wh.gps_points_clean.count()
    assert counts[("profile", "trip_profile")] == chain.trip_profile.count()
    assert counts[("profile", "region_grid_profile")] == chain.region_grid_profile.count()
    assert counts[("mart", "ads_daily_overview")] == chain.marts["daily_overview"].count()
    assert counts[("report", "report_series")] == chain.report_datasets["report_series"].count()
    assert len([k for k in counts if k[0] == "mart"]) == 23


def test_rerun_replaces_outputs(spark, built):
    _, root, raw, expectations, first = built
    again = {(r["layer"], r["table_name"]): r["row_count"]
             for r in layers.rebuild_warehouse(spark, raw, root, expectations).collect()}
    assert again == first


def test_reports_and_previews(spark, built):
    _, root, _, _, _ = built
    for report in ("cleaning_report", "profile_checks", "row_count_checks", "mart_checks"):
        assert spark.read.json(f"{root}/reports/{report}").count() > 0
    previews = {r["table_name"]: r["preview_rows"] for r in layers.export_mart_previews(spark, root).collect()}
    assert len(previews) == 23 and all(0 <= n <= 20 for n in previews.values())
    overview = spark.read.option("header", True).csv(f"{root}/previews/ads_daily_overview")
    assert overview.columns[0] == "stat_date"


@pytest.mark.parametrize("name", ["trip_profile", "region_grid_profile", "vehicle_day_profile", "time_slot_profile"])
def test_written_profiles_equal_the_lazy_ones(spark, built, name):
    _, root, raw, _, _ = built
    lazy = getattr(ProfileChain.over(TripWarehouse(raw)), name)
    written = spark.read.parquet(f"{root}/{name}").select(*lazy.columns)
    # Sums of doubles may differ in the last bits with the order of addition.
    assert differences(*spark_rows(lazy), *spark_rows(written)) == []


def test_preview_is_the_first_rows_in_stored_order(spark, built):
    from taxiflow.operators.marts import mart_order

    _, root, _, _, _ = built
    layers.export_mart_previews(spark, root)
    mart = spark.read.parquet(f"{root}/ads_hourly_trend")
    first = [tuple(str(v) if v is not None else None for v in r)
             for r in mart.orderBy(*mart_order("hourly_trend")).limit(20).collect()]
    preview = spark.read.option("header", True).csv(f"{root}/previews/ads_hourly_trend")
    rows = [tuple(r) for r in preview.collect()]
    assert preview.columns == mart.columns
    assert [r[:3] for r in rows] == [r[:3] for r in first]


def test_counts_outlive_a_second_build_over_half_written_tables(spark, built, tmp_path):
    _, _, raw, _, counts = built
    root = str(tmp_path / "warehouse")
    first = layers.build_clean_layer(spark, raw, root)
    spark.range(3).write.mode("overwrite").parquet(f"{root}/trips_clean")  # as if a build had stopped half way
    second = layers.build_clean_layer(spark, raw, root)
    expected = {name: n for (layer, name), n in counts.items() if layer == "clean"}
    assert {r.table_name: r.row_count for r in first.collect()} == expected
    assert {r.table_name: r.row_count for r in second.collect()} == expected


def test_an_empty_delivery_leaves_the_tables(spark, built):
    _, root, raw, _, counts = built
    with pytest.raises(ValueError, match="no trip records"):
        layers.build_clean_layer(spark, raw.limit(0), root)
    assert spark.read.parquet(f"{root}/trips_clean").count() == counts["clean", "trips_clean"]


def test_each_input_folder_has_its_own_warehouse(spark):
    roots = {jobs._output_root(spark, d, "trips") for d in ("/a/sf0.1", "/b/sf0.1", "/a_b/sf0.1", "/a/b/sf0.1", "/a/sf0.1/")}
    assert len(roots) == 4


def test_ingest_writes_records_and_quarantine(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    records = jobs.ingest_json_trip_records(spark, folder)
    root = jobs._output_root(spark, folder, "json")
    rejected = spark.read.parquet(f"{root}/raw/quarantine")
    assert records.count() > 0 and rejected.count() == jobs.json_quarantine(spark, folder).count() > 0


def test_rows_are_counted_as_they_are_written(spark, tmp_path, monkeypatch):
    days = spark.range(10).selectExpr("id AS n", "nullif(id % 3, 0) AS day")
    tables = {"some": days, "none": days.where("n > 90"), "twice": days.union(days)}
    rows = layers.write_tables(tables, str(tmp_path), partition_by={"some": ("day",)})
    assert rows == {"some": 10, "none": 0, "twice": 20}
    assert {r.table_name: r.row_count for r in layers.written_counts(spark, str(tmp_path), tables).collect()} == rows

    def read(spark, root, name):
        raise AssertionError(f"{name} is read back")

    monkeypatch.setattr(layers, "read_layer", read)
    assert {r.table_name: r.row_count for r in layers.written_counts(spark, str(tmp_path), ("some", "none"), rows).collect()} == {"some": 10, "none": 0}


def test_marts_made_of_others_read_their_written_copies(spark, built, monkeypatch):
    _, root, _, _, _ = built
    plans = {}

    def write(df, root, name, write_table=layers.write_table, **options):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write_table(df, root, name, **options)

    monkeypatch.setattr(layers, "write_table", write)
    layers.build_mart_layer(spark, root)
    derived = {"daily_growth_compare", "peak_window_top3_daily", "trip_efficiency_by_period_daily", "vehicle_route_stability_5d", "road_top20_daily",
               "road_watchlist_daily", "region_top20_daily", "dispatch_focus_grid_daily", "abnormal_vehicle_daily_summary"}
    assert {name for name in MART_NAMES if "/ads_" in plans[f"ads_{name}"]} == derived
    lazy = marts_of(layers.read_profile_layer(spark, root))
    assert {name: gaps for name in derived if (gaps := differences(*spark_rows(lazy[name]), *spark_rows(spark.read.parquet(f"{root}/ads_{name}"))))} == {}


def test_previews_count_the_rows_they_hold(spark, tmp_path):
    rows = spark.createDataFrame([(i, None) for i in range(30)], "n long, day string")
    for df, n in ((rows, 20), (rows.where("n < 3"), 3), (rows.where("n > 90"), 0)):
        assert layers.export_preview(df, [F.col("n").asc_nulls_last()], str(tmp_path / "preview"), 20) == n
        assert spark.read.schema("n long, day string").option("header", True).csv(str(tmp_path / "preview")).count() == n

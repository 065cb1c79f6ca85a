"""Properties that tie the layers together, checked on the sf0.01 tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from taxiflow.plans import jobs, layers
from taxiflow.plans.warehouse import ProfileChain, TripWarehouse
from taxiflow.sources.raw import with_trip_identity


@pytest.fixture(scope="module")
def chain(spark, data_root):
    wh = TripWarehouse(jobs.read_raw_trips(spark, os.path.join(data_root, "sf0.01")))
    wh.__dict__["normalized"] = wh.normalized.persist()
    yield wh, ProfileChain.over(wh)
    wh.normalized.unpersist()


def test_child_rows_equal_trip_counts(chain):
    wh, _ = chain
    sums = wh.trips_clean.agg(
        F.sum("point_count").alias("p"), F.sum("matched_segment_count").alias("m"), F.sum("route_edge_count").alias("e")
    ).first()
    assert wh.gps_points_clean.count() == sums["p"]
    assert wh.matched_segments_clean.count() == sums["m"]
    assert wh.route_edges_clean.count() == sums["e"]


def test_trips_agree_across_profiles_and_marts(chain):
    _, ch = chain
    trips = ch.trip_profile.count()
    assert ch.vehicle_day_profile.agg(F.sum("trip_cnt")).first()[0] == trips
    assert ch.vehicle_5d_profile.agg(F.sum("total_trip_cnt")).first()[0] == trips
    assert ch.marts["daily_overview"].agg(F.sum("total_trip_cnt")).first()[0] == trips
    with_hour = ch.trip_profile.where(F.col("biz_start_hour").isNotNull()).count()
    assert ch.time_slot_profile.agg(F.sum("trip_cnt")).first()[0] == with_hour


def test_daily_shares_sum_to_one(chain):
    _, ch = chain
    for mart, share in (("hourly_trend", "trip_share_in_day"), ("trip_structure_daily", "trip_ratio"),
                        ("time_period_summary_daily", "trip_ratio_in_day")):
        for row in ch.marts[mart].groupBy("stat_date").agg(F.sum(share).alias("s")).collect():
            assert math.isclose(row["s"], 1.0, rel_tol=1e-9)


def test_results_survive_repartitioning(spark, chain):
    wh, ch = chain
    shuffled = ProfileChain(
        wh.trips_clean.repartition(3), wh.gps_points_clean.repartition(5, "point_index"),
        wh.matched_segments_clean.repartition(7), wh.route_edges_clean.repartition(2),
    )
    cols = ["road_id", "stat_date", "pass_cnt", "vehicle_cnt", "trip_cnt", "peak_bias_type"]
    a = sorted(tuple(r) for r in ch.road_day_profile.select(*cols).collect())
    b = sorted(tuple(r) for r in shuffled.road_day_profile.select(*cols).collect())
    assert a == b


def test_business_hours_ignore_the_session_time_zone(spark, chain):
    _, ch = chain
    before = {r["trip_id"]: (r["biz_start_hour"], r["stat_date"]) for r in ch.trip_business_time.collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = {r["trip_id"]: (r["biz_start_hour"], r["stat_date"])
                 for r in ProfileChain.over(chain[0]).trip_business_time.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_json_delivery_cleans_like_its_parsed_records(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    counts = {r["table_name"]: r["row_count"]
              for r in layers.build_clean_layer(
                  spark, with_trip_identity(jobs.ingest_json_trip_records(spark, data_dir).drop("trip_id", "line_id")),
                  str(tmp_path / "json_warehouse")).collect()}
    wh = TripWarehouse(with_trip_identity(jobs.ingest_json_trip_records(spark, data_dir).drop("trip_id", "line_id")))
    assert counts == {name: getattr(wh, name).count() for name in counts}
    assert counts["trips_clean"] == jobs.ingest_json_trip_records(spark, data_dir).count()

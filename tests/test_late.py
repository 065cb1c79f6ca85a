"""A late delivery leaves the warehouse as a rebuild over both deliveries would, also after a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from taxiflow.plans import late, layers
from taxiflow.sources.raw import read_raw_trips
from tests.frames import differences, spark_rows

TABLES = [name for names in late.LAYERS.values() for name in names]


def _build(spark, raw, root):
    layers.build_clean_layer(spark, raw, root)
    layers.build_profile_layer(spark, root)
    layers.build_mart_layer(spark, root)


def _unequal(spark, root, other):
    found = {}
    for name in TABLES:
        mine, theirs = spark.read.parquet(f"{root}/{name}"), spark.read.parquet(f"{other}/{name}")
        if gaps := differences(*spark_rows(mine), *spark_rows(theirs.select(*mine.columns))):
            found[name] = gaps
    return found


@pytest.fixture(scope="module")
def deliveries(spark, data_root, tmp_path_factory):
    """Trips that stand, a late delivery with new and replaced ones, and a warehouse built of both."""
    raw = read_raw_trips(spark, os.path.join(data_root, "sf0.001", "taxi_trips.parquet"))
    held = raw.where("trip_index % 5 <> 0")
    # One file's trips are all replaced by empty records; others come back with another vehicle.
    first = raw.agg(F.min("source_file")).first()[0]
    empty = F.array().cast("array<double>")
    changed = held.where("trip_index % 7 = 0").withColumn("devid", F.lit(77).cast("long")).unionByName(raw.where("trip_index % 5 = 0"))
    hollow = held.where(F.col("source_file") == first).withColumns({c: empty for c in ("lon", "lat", "tms")})
    new = changed.where(F.col("source_file") != first).unionByName(hollow)
    root = str(tmp_path_factory.mktemp("both"))
    _build(spark, held.join(new, "trip_id", "left_anti").unionByName(new), root)
    return held, new, root


def test_load_equals_a_rebuild_also_after_a_stop_and_again(spark, deliveries, tmp_path, monkeypatch):
    held, new, both = deliveries
    root = str(tmp_path)
    _build(spark, held, root)
    before = {r.table_name: r.row_count for r in layers.written_counts(spark, root, TABLES).collect()}

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopping:
        stopping.setattr(late._Load, "log", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            late.load_delivery(spark, new, root)  # before anything was replaced
    with monkeypatch.context() as stopping:
        stopping.setitem(late.PARTS, "region_grid_profile", "no such column")
        stopping.setattr(late._Load, "prepare", lambda self, raw, prepare=late._Load.prepare: (
            stopping.setitem(late.PARTS, "region_grid_profile", "stat_date"), prepare(self, raw),
            stopping.setitem(late.PARTS, "region_grid_profile", "no such column")))
        with pytest.raises(Exception, match="no such column"):
            late.load_delivery(spark, new, root)  # with most tables replaced
    found = {r.table_name: (r.rows_before, r.row_count) for r in late.load_delivery(spark, new, root).collect()}
    assert _unequal(spark, root, both) == {}
    assert {name: n for name, (n, _) in found.items()} == before and len(found) == 35
    assert all(spark.read.parquet(f"{root}/{name}").count() == n for name, (_, n) in found.items())


def test_a_stopped_load_is_forgotten_by_a_new_build(spark, deliveries):
    _, _, root = deliveries
    load = late._Load(spark, root, "stopped", late.DEFAULT_CONFIG)
    load.log("ready", layers.written_counts(spark, root, TABLES[:1]))
    assert set(late._unfinished(spark, root)) == {"stopped"}
    layers.write_table(spark.createDataFrame([("another",)], "build string"), root, layers.BUILD)
    assert late._unfinished(spark, root) == {}

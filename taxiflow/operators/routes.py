"""Usual distances and driving times between places: detours, leg times and the fastest ways from taxi stands.

`trips` is a table of `taxiflow.operators.trips.trip_rows`, `segments` is
matched_segments_clean.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.config import DEFAULT_CONFIG, WarehouseConfig
from taxiflow.functions.columns import haversine_km
from taxiflow.operators.services import MAX_GAP_S, cell_id
from taxiflow.sources.staging import staged

#: Roads that one task searches at a time; the road network of a city fits in one block.
ROADS_PER_BLOCK = 200_000


def trip_detours(trips: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distance of every valid trip against the median of the other trips between the same two map cells.

    The median without a trip is one of the two or three middle distances of
    all, so only those are looked up: trips are counted in steps of 10 m, and
    just the steps that hold the middle are sorted.  A pair of cells with a
    large share of all trips is thus never sorted in one task.
    """
    pair = ["origin", "dest"]
    usable = staged(
        trips.where("is_valid_trip AND trip_distance_km > 0").select(
            "trip_id", "devid", "stat_date", "trip_distance_km",
            haversine_km("pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", cfg.earth_radius_km).alias("direct_distance_km"),
            cell_id("pickup_lon", "pickup_lat", cfg).alias("origin"), cell_id("dropoff_lon", "dropoff_lat", cfg).alias("dest"),
            F.floor(F.col("trip_distance_km") * 100).alias("step"),
        ).where("origin IS NOT NULL AND dest IS NOT NULL"),
        "detour_trips",
    )
    all_steps = Window.partitionBy(*pair)
    steps = usable.groupBy(*pair, "step").agg(F.count("*").alias("n")).select(
        *pair, "step", "n", (F.sum("n").over(all_steps.orderBy("step")) - F.col("n")).alias("below"), F.sum("n").over(all_steps).alias("trip_cnt")
    ).withColumn("middle", F.expr("trip_cnt div 2"))
    holding = steps.where("trip_cnt > 1 AND below < middle + 1 + trip_cnt % 2 AND below + n >= middle").drop("n")
    upto = F.col("below") + F.sum("same").over(Window.partitionBy(*pair, "step").orderBy("trip_distance_km"))
    places = (
        usable.groupBy(*pair, "step", "trip_distance_km").agg(F.count("*").alias("same"))
        .join(holding, [*pair, "step"]).withColumn("upto", upto)
    )
    at = "max(CASE WHEN middle + {0} > upto - same AND middle + {0} <= upto THEN trip_distance_km END) AS m{0}"
    middles = places.groupBy(*pair, "trip_cnt").agg(*[F.expr(at.format(i)) for i in range(3)])
    # Leaving a trip out moves every distance from its own on one place down.
    lower, upper = ("CASE WHEN trip_distance_km <= m{} THEN m{} ELSE m{} END".format(i, i + 1, i) for i in range(2))
    usual = F.expr(f"CASE WHEN trip_cnt % 2 = 0 THEN {lower} ELSE ({lower} + {upper}) / 2 END")
    return usable.join(middles, pair, "left").withColumn("usual_distance_km", usual).select(
        "trip_id", "devid", "stat_date", "trip_distance_km", "direct_distance_km",
        F.expr("coalesce(trip_cnt - 1, 0L)").alias("peer_trip_cnt"), "usual_distance_km",
        (F.col("trip_distance_km") / F.col("usual_distance_km")).alias("detour_ratio"),
    )


def road_leg_times(segments: DataFrame) -> DataFrame:
    """Median seconds from one road to the next, over adjacent valid segments at most MAX_GAP_S apart.

    Seconds are whole and at most MAX_GAP_S, so the values that a median is
    taken from are few, however many trips drive from one road to the other.
    """
    order = Window.partitionBy("trip_id").orderBy("segment_index")
    valid = F.when(F.col("segment_is_valid"), F.struct("road_id", "match_ts"))
    steps = segments.select("road_id", "match_ts", "segment_is_valid", F.lag(valid).over(order).alias("before"))
    return (
        steps.where("segment_is_valid AND before.road_id <> road_id")
        .select(F.col("before.road_id").alias("from_road_id"), F.col("road_id").alias("to_road_id"), (F.col("match_ts") - F.col("before.match_ts")).alias("s"))
        .where(f"s > 0 AND s <= {MAX_GAP_S}")
        .groupBy("from_road_id", "to_road_id")
        .agg(F.expr("CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY s) AS BIGINT)").alias("leg_s"), F.count("*").alias("leg_cnt"))
    )


def area_stands(trips: DataFrame, areas: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """(area_id, road_id): the road where most trips with pickup in a demand area start, ties to the smaller road."""
    starts = trips.select(cell_id("pickup_lon", "pickup_lat", cfg).alias("grid_id"), F.expr("try_element_at(array_compact(passes), 1)").alias("road_id"))
    return (
        starts.where("grid_id IS NOT NULL AND road_id IS NOT NULL").groupBy("grid_id", "road_id").agg(F.count("*").alias("n"))
        .join(areas.select("grid_id", "area_id"), "grid_id")
        .groupBy("area_id", "road_id").agg(F.sum("n").alias("n"))
        .groupBy("area_id").agg(F.expr("min(struct(-n AS n, road_id)).road_id").alias("road_id"))
    )


def _reached(legs: pd.DataFrame, labels: pd.DataFrame) -> pd.DataFrame:
    """Best labels of the roads of one block, and what its legs offer to roads of other blocks."""
    onward = defaultdict(list)
    for start, end, seconds, inside in zip(legs["from_road_id"], legs["to_road_id"], legs["leg_s"], legs["inside"], strict=True):
        onward[start].append((end, seconds, inside))
    todo = list(zip(labels["drive_s"], labels["area_id"], labels["road_id"], strict=True))
    heapify(todo)
    best, offers = {}, {}
    while todo:
        drive, area, road = heappop(todo)
        if road in best:
            continue
        best[road] = (drive, area)
        for end, seconds, inside in onward[road]:
            if not inside:
                offers[end] = min(offers.get(end, (drive + seconds, area)), (drive + seconds, area))
            elif end not in best:
                heappush(todo, (drive + seconds, area, end))
    rows = [(r, *label, True) for r, label in best.items()] + [(r, *label, False) for r, label in offers.items()]
    return pd.DataFrame(rows, columns=["road_id", "drive_s", "area_id", "settled"])


def fastest_routes(legs: DataFrame, stands: DataFrame) -> DataFrame:
    """Fastest way from the nearest stand to every road that the legs lead to.

    Roads are dealt into blocks of about ROADS_PER_BLOCK neighbouring ids.
    Each round searches every block to its end from the labels known so far
    and passes labels on to other blocks; the search is over when none of
    those is an improvement.  Rounds thus count crossings between blocks, not
    roads; they stay few in larger networks if neighbouring roads have
    neighbouring ids.  Equally fast ways go to the smaller area_id.
    """
    ids = legs.select(F.explode(F.array("from_road_id", "to_road_id")).alias("road_id")).distinct()
    blocks = -(-ids.count() // ROADS_PER_BLOCK)
    shares = ", ".join(str(i / blocks) for i in range(1, blocks))
    bounds = ids.agg(F.expr(f"percentile_approx(road_id, array({shares}))")).first()[0] if blocks > 1 else []
    block = "size(filter(array({}), b -> b < {{}}))".format(", ".join(f"{b}L" for b in bounds))
    roads = legs.select(
        "from_road_id", "to_road_id", "leg_s", F.expr(block.format("from_road_id")).alias("block"),
        F.expr(f"{block.format('from_road_id')} = {block.format('to_road_id')}").alias("inside"),
    )
    labels = stands.groupBy("road_id").agg(F.min("area_id").alias("area_id")).select("road_id", F.lit(0).cast("long").alias("drive_s"), "area_id")
    while True:
        known = labels.select("road_id", "drive_s", "area_id", F.expr(block.format("road_id")).alias("block"))
        found = roads.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(_reached, "road_id long, drive_s long, area_id string, settled boolean")
        label = F.struct("drive_s", "area_id")
        merged = staged(found.groupBy("road_id").agg(F.min(label).alias("best"), F.min(F.when(F.col("settled"), label)).alias("settled")), "labels")
        labels = merged.select("road_id", "best.drive_s", "best.area_id")
        if merged.where("settled IS NULL OR best < settled").isEmpty():
            break
    before = labels.select(F.col("road_id").alias("from_road_id"), F.col("drive_s").alias("from_s"), "area_id")
    last = (
        legs.join(before, "from_road_id").select(F.col("to_road_id").alias("road_id"), (F.col("from_s") + F.col("leg_s")).alias("drive_s"), "area_id", "from_road_id")
        .join(labels, ["road_id", "drive_s", "area_id"]).groupBy("road_id").agg(F.min("from_road_id").alias("prev_road_id"))
    )
    return labels.join(last, "road_id", "left").select("road_id", "area_id", "drive_s", "prev_road_id")

"""Tables behind the dashboard's services: demand flows, areas, road speeds, trip replay and fleet use.

`trips` is a table of `taxiflow.operators.trips.trip_rows`: one row per trip
with its date, hours, flags, endpoints and distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import asin, cos, radians, sin, sqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.config import DEFAULT_CONFIG, WarehouseConfig
from taxiflow.functions.columns import bands, business_hour, haversine_sql, num
from taxiflow.functions.ranking import with_rank
from taxiflow.operators.trips import DISTANCE_LEVELS, row_points
from taxiflow.sources.raw import business_date_of_file
from taxiflow.sources.staging import staged

#: Neighbouring points or segments further apart in time are not joined.
MAX_GAP_S = 180
#: A vehicle stands while it stays this near to where it came to a stop, for this long at least.
STOP_RADIUS_KM = 0.1
MIN_STOP_S = 60
#: Orders are collected for this long before they are paired for shared rides.
SHARE_BATCH_S = 600


def cell_id(lon: str, lat: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> Column:
    """Name of the map cell of a position; NULL without both coordinates."""
    cell = num(cfg.grid_cell_deg)
    return F.expr(f"CAST(floor({lon} / {cell}) AS STRING) || '_' || CAST(floor({lat} / {cell}) AS STRING)")


# ---------------------------------------------------------------- demand


def od_flow_daily(trips: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trips from each map cell to each other per business day, and how many more than back.

    Both directions of a pair of cells meet in one window, so the flows are
    computed once.
    """
    flows = (
        trips.select("*", cell_id("pickup_lon", "pickup_lat", cfg).alias("origin_grid_id"),
                     cell_id("dropoff_lon", "dropoff_lat", cfg).alias("dest_grid_id"))
        .where("origin_grid_id IS NOT NULL AND dest_grid_id IS NOT NULL")
        .groupBy("stat_date", "origin_grid_id", "dest_grid_id")
        .agg(
            F.count("*").alias("trip_cnt"), F.count_distinct("devid").alias("vehicle_cnt"),
            F.count_if("peak_trip_flag").alias("peak_trip_cnt"), F.count_if("night_trip_flag").alias("night_trip_cnt"),
            F.avg("trip_distance_km").alias("avg_trip_distance_km"), F.avg("trip_duration_min").alias("avg_trip_duration_min"),
        )
    )
    pair = Window.partitionBy("stat_date", F.least("origin_grid_id", "dest_grid_id"), F.greatest("origin_grid_id", "dest_grid_id"))
    back = F.sum("trip_cnt").over(pair) - F.col("trip_cnt")
    within = F.col("origin_grid_id") == F.col("dest_grid_id")
    return flows.withColumn("net_trip_cnt", F.when(within, F.lit(0)).otherwise(F.col("trip_cnt") - back).cast("long"))


def order_length_by_cell(trips: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Short and long trips by pickup cell and time period, with the cell's rank for each.

    A period holds at most one row per map cell, so its ranks are a plain window.
    """
    level = bands("trip_distance_km", cfg.distance_cuts, DISTANCE_LEVELS)
    counts = (
        trips.select("*", cell_id("pickup_lon", "pickup_lat", cfg).alias("grid_id"), level.alias("level"))
        .where("grid_id IS NOT NULL")
        .groupBy("grid_id", "time_period_type")
        .agg(
            F.count("*").alias("trip_cnt"), F.expr("count_if(level = 'short')").alias("short_trip_cnt"),
            F.expr("count_if(level IN ('long', 'extra_long'))").alias("long_trip_cnt"),
            F.avg("trip_distance_km").alias("avg_trip_distance_km"), F.avg("trip_duration_min").alias("avg_trip_duration_min"),
        )
    )
    rank = "CAST(row_number() OVER (PARTITION BY time_period_type ORDER BY {} DESC, grid_id) AS BIGINT)"
    return counts.select(
        "grid_id", "time_period_type", "trip_cnt", "short_trip_cnt", "long_trip_cnt",
        (F.col("short_trip_cnt") / F.col("trip_cnt")).alias("short_trip_ratio"),
        (F.col("long_trip_cnt") / F.col("trip_cnt")).alias("long_trip_ratio"), "avg_trip_distance_km", "avg_trip_duration_min",
        F.expr(rank.format("short_trip_cnt")).alias("short_rank"), F.expr(rank.format("long_trip_cnt")).alias("long_rank"),
    )


def trip_share_candidates(trips: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs of valid trips that could have shared a taxi, and the distance that each pair would have saved.

    Trips between the same two map cells that start in the same ten minutes
    are paired by falling distance, which saves the most in total: the shorter
    trip of each pair.  A trip is in one pair at most, so there are never more
    pairs than half the trips, and each group is as small as ten minutes'
    orders between two cells.
    """
    batch = Window.partitionBy("stat_date", "origin_grid_id", "dest_grid_id", "batch").orderBy(
        F.desc(F.round("trip_distance_km", 3)), "trip_id"
    )
    return (
        trips.where("is_valid_trip AND trip_distance_km > 0 AND biz_start_time IS NOT NULL")
        .select("trip_id", "stat_date", "biz_start_time", "trip_distance_km",
                cell_id("pickup_lon", "pickup_lat", cfg).alias("origin_grid_id"),
                cell_id("dropoff_lon", "dropoff_lat", cfg).alias("dest_grid_id"),
                F.expr(f"unix_seconds(biz_start_time) div {SHARE_BATCH_S}").alias("batch"))
        .where("origin_grid_id IS NOT NULL AND dest_grid_id IS NOT NULL")
        .withColumns({
            "place": F.row_number().over(batch),
            "other": F.lead(F.struct("trip_id", "biz_start_time", "trip_distance_km")).over(batch),
        })
        .where("place % 2 = 1 AND other IS NOT NULL")
        .select("stat_date", "origin_grid_id", "dest_grid_id", "trip_id", F.col("other.trip_id").alias("shared_trip_id"),
                F.expr("abs(unix_seconds(biz_start_time) - unix_seconds(other.biz_start_time))").alias("wait_s"),
                F.col("other.trip_distance_km").alias("saved_km"))
    )


def demand_areas(events: DataFrame) -> DataFrame:
    """Map cells grouped around local peaks of demand, from pickup and dropoff events (grid_x, grid_y).

    Every cell points to the busiest of itself and its neighbours.  Pointers
    are then doubled: each cell takes over the pointer of the cell that it
    points to, so a chain of n cells reaches its peak after log2(n) rounds.
    Between equally busy cells the one with the smaller grid_x, then grid_y, wins.
    """
    cells = staged(events.groupBy("grid_x", "grid_y").agg(F.count("*").alias("n")), "cells")
    offers = cells.select(
        "n", "grid_x", "grid_y", F.explode(F.expr("sequence(-1L, 1L)")).alias("dx")
    ).select("*", F.explode(F.expr("sequence(-1L, 1L)")).alias("dy"))
    busiest = offers.groupBy((F.col("grid_x") + F.col("dx")).alias("grid_x"), (F.col("grid_y") + F.col("dy")).alias("grid_y")).agg(
        F.expr("max(struct(n, -grid_x AS x, -grid_y AS y))").alias("top")
    )
    name = "CAST({} AS STRING) || '_' || CAST({} AS STRING)"
    pointers = staged(
        cells.join(busiest, ["grid_x", "grid_y"]).select(
            F.expr(name.format("grid_x", "grid_y")).alias("grid_id"), F.col("n").alias("total_od_trip_cnt"),
            F.expr(name.format("-top.x", "-top.y")).alias("area_id"),
        ),
        "pointers",
    )
    while True:
        onward = pointers.select(F.col("grid_id").alias("area_id"), F.col("area_id").alias("next"))
        moved = staged(pointers.join(onward, "area_id"), "pointers")
        pointers = moved.select("grid_id", "total_od_trip_cnt", F.col("next").alias("area_id"))
        if moved.where("next <> area_id").isEmpty():
            break
    areas = pointers.groupBy("area_id").agg(F.count("*").alias("area_cell_cnt"), F.sum("total_od_trip_cnt").alias("area_od_trip_cnt"))
    return pointers.join(areas, "area_id").select("grid_id", "total_od_trip_cnt", "area_id", "area_cell_cnt", "area_od_trip_cnt")


def area_driver_ranking(trips: DataFrame, areas: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Vehicles ranked by pickups within each demand area, with their share and coverage of it.

    Pickups are summed by cell, vehicle and day before they meet the areas,
    and ranks are numbered in blocks, so a busy cell or area fills no task.
    """
    pickups = (
        trips.select(cell_id("pickup_lon", "pickup_lat", cfg).alias("grid_id"), "devid", "stat_date", "trip_distance_km")
        .where("grid_id IS NOT NULL")
        .groupBy("grid_id", "devid", "stat_date")
        .agg(F.count("*").alias("n"), F.sum("trip_distance_km").alias("km"))
        .join(areas.select("grid_id", "area_id", "area_cell_cnt"), "grid_id")
    )
    per_vehicle = pickups.groupBy("area_id", "area_cell_cnt", "devid").agg(
        F.sum("n").alias("pickup_trip_cnt"), F.count_distinct("stat_date").alias("active_day_cnt"),
        F.sum("km").alias("total_distance_km"), F.count_distinct("grid_id").alias("cells"),
    )
    totals = per_vehicle.groupBy("area_id").agg(F.sum("pickup_trip_cnt").alias("area_pickups"))
    shares = per_vehicle.where("devid IS NOT NULL").join(totals, "area_id").select(
        "area_id", "devid", "pickup_trip_cnt", "active_day_cnt", "total_distance_km",
        (F.col("pickup_trip_cnt") / F.col("area_pickups")).alias("pickup_share"),
        (F.col("cells") / F.col("area_cell_cnt")).alias("cell_coverage_ratio"),
    )
    return with_rank(shares, "pickup_trip_cnt", "devid", "rank_in_area", within=["area_id"])


def area_fleet_balance_hourly(trips: DataFrame, areas: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders against vehicles that become free, per demand area, day and hour, and how long these wait.

    A freed vehicle's next order depends on the second only, so the orders of
    a vehicle-day are first reduced to one for each second: the search for the
    next one sorts as many rows as a day has seconds, however many trips share
    the vehicle id.  Trips meet the areas after they are summed by map cell.
    """
    usable = staged(
        trips.where("biz_end_time > biz_start_time").select(
            "trip_id", "devid", "stat_date", "biz_start_hour", "biz_end_hour",
            F.expr("unix_seconds(biz_start_time)").alias("a"), F.expr("unix_seconds(biz_end_time)").alias("b"),
            cell_id("pickup_lon", "pickup_lat", cfg).alias("pickup_id"), cell_id("dropoff_lon", "dropoff_lat", cfg).alias("dropoff_id"),
        ),
        "fleet_trips",
    )
    order = "struct({} AS t, {} AS next)"
    starts, ends = order.format("a", "struct(a AS start, trip_id, pickup_id)"), order.format("b", "CAST(NULL AS struct<start: bigint, trip_id: string, pickup_id: string>)")
    later = Window.partitionBy("devid", "stat_date").orderBy(F.desc("t"))
    moments = (
        usable.where("devid IS NOT NULL").select("devid", "stat_date", F.expr(f"inline(array({starts}, {ends}))"))
        .groupBy("devid", "stat_date", "t").agg(F.min("next").alias("next"))
        .select("devid", "stat_date", F.col("t").alias("b"), F.last("next", ignorenulls=True).over(later).alias("next"))
    )
    waits = F.when(F.col("next").isNotNull(), F.col("n"))
    freed = (
        usable.where("dropoff_id IS NOT NULL").groupBy("devid", "stat_date", "b", "biz_end_hour", "dropoff_id").agg(F.count("*").alias("n"))
        .join(moments, ["devid", "stat_date", "b"], "left")
        .groupBy("stat_date", F.col("biz_end_hour").alias("biz_hour"), F.col("dropoff_id").alias("grid_id"), F.col("next.pickup_id").alias("next_id"))
        .agg(F.sum("n").alias("freed_cnt"), F.sum(waits).alias("next_order_cnt"), F.sum(waits * (F.col("next.start") - F.col("b"))).alias("wait_s"))
    )
    orders = usable.where("pickup_id IS NOT NULL").groupBy("stat_date", F.col("biz_start_hour").alias("biz_hour"), F.col("pickup_id").alias("grid_id")).agg(
        F.count("*").alias("order_cnt"))
    of_cell, of_next = areas.select("grid_id", "area_id"), areas.select(F.col("grid_id").alias("next_id"), F.col("area_id").alias("next_area_id"))
    both = freed.join(of_next, "next_id", "left").unionByName(orders, allowMissingColumns=True).join(of_cell, "grid_id")
    total = {c: F.expr(f"coalesce(sum({c}), 0L)") for c in ("order_cnt", "freed_cnt", "next_order_cnt")}
    return both.groupBy("area_id", "stat_date", "biz_hour").agg(
        *[c.alias(name) for name, c in total.items()], F.sum("wait_s").alias("wait_s"),
        F.expr("coalesce(sum(next_order_cnt) FILTER (WHERE next_area_id = area_id), 0L)").alias("same"),
    ).select(
        "area_id", "stat_date", "biz_hour", "order_cnt", "freed_cnt", (F.col("freed_cnt") - F.col("order_cnt")).alias("balance_cnt"), "next_order_cnt",
        F.expr("try_divide(wait_s / 60.0D, next_order_cnt)").alias("avg_wait_min"), F.expr("try_divide(same, next_order_cnt)").alias("same_area_ratio"),
    )


# ---------------------------------------------------------------- vehicles


def vehicle_utilization_daily(business: DataFrame) -> DataFrame:
    """Time on trips, idle time and parallel trips of each vehicle-day, by a sweep over starts and ends.

    Starts and ends are first summed by second, so the sweep of a vehicle-day
    has as many rows as it has distinct seconds, however many trips share the
    vehicle id.  A trip that starts as another ends leaves no gap and runs
    beside none.
    """
    moments = (
        business.where("devid IS NOT NULL AND biz_end_time > biz_start_time")
        .select("devid", "stat_date", F.expr("unix_seconds(biz_start_time)").alias("a"), F.expr("unix_seconds(biz_end_time)").alias("b"))
        .select("devid", "stat_date", F.expr("inline(array(struct(a AS t, 1 AS step, 1 AS trips), struct(b AS t, -1 AS step, 0 AS trips)))"))
        .groupBy("devid", "stat_date", "t")
        .agg(F.sum("step").alias("step"), F.sum("trips").alias("trips"))
    )
    day = Window.partitionBy("devid", "stat_date").orderBy("t")
    swept = moments.select(
        "devid", "stat_date", "t", "trips", F.sum("step").over(day).alias("running"), (F.lead("t").over(day) - F.col("t")).alias("lasts")
    )
    idle = F.when(F.col("running") == 0, F.col("lasts"))
    return swept.groupBy("devid", "stat_date").agg(
        F.sum("trips").alias("trip_cnt"), F.timestamp_seconds(F.min("t")).alias("first_start_time"),
        F.timestamp_seconds(F.max("t")).alias("last_end_time"), ((F.max("t") - F.min("t")) / 60.0).alias("span_min"),
        (F.sum(F.when(F.col("running") > 0, F.col("lasts"))) / 60.0).alias("on_trip_min"),
        (F.coalesce(F.sum(idle), F.lit(0)) / 60.0).alias("idle_min"), F.count(idle).alias("idle_gap_cnt"),
        (F.coalesce(F.max(idle), F.lit(0)) / 60.0).alias("longest_idle_min"), F.max("running").alias("max_parallel_trips"),
    ).select(
        "devid", "stat_date", "trip_cnt", "first_start_time", "last_end_time", "span_min", "on_trip_min", "idle_min",
        (F.col("on_trip_min") / F.col("span_min")).alias("utilization_ratio"), "idle_gap_cnt", "longest_idle_min", "max_parallel_trips",
    )


def trip_replay_minutes(points: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Position of every trip at each full minute, from gps_points_clean.

    Minutes between neighbouring points are interpolated, unless the points
    are more than MAX_GAP_S apart; a point on a full minute always counts.
    """
    order = Window.partitionBy("trip_id").orderBy("tms", "point_index")
    valid = points.where("point_is_valid").select("trip_id", "source_file", "devid", "point_index", "tms", "lon", "lat")
    first = valid.withColumn("before", F.lag("tms").over(order)).where("before IS NULL OR before < tms")
    after = F.lead(F.struct("tms", "lon", "lat")).over(order)
    reached = f"CASE WHEN after.tms - tms <= {MAX_GAP_S} THEN after.tms - 1 ELSE tms END"
    full = "(tms + pmod(-tms, 60))"
    minutes = first.withColumn("after", after).select(
        "*", F.explode(F.expr(f"CASE WHEN {full} <= {reached} THEN sequence({full}, {reached}, 60L) END")).alias("minute")
    )
    part = "(minute - tms) / CAST(after.tms - tms AS DOUBLE)"
    return minutes.select(
        "trip_id", F.timestamp_seconds(F.col("minute") - cfg.gps_offset_hours * 3600).alias("biz_minute"),
        business_date_of_file("source_file").alias("stat_date"), "devid",
        *[F.expr(f"CASE WHEN minute = tms THEN {c} ELSE {c} + (after.{c} - {c}) * {part} END").alias(c) for c in ("lon", "lat")],
    )


def _stops(points: list[tuple[int, float, float]], radius_km: float) -> Iterator[list[tuple[int, float, float]]]:
    """Runs of points (t, lon, lat) that are stops.  Any other run is shorter than MIN_STOP_S, so the search is linear."""

    def km(a: tuple, b: tuple) -> float:
        y, z = radians(a[2]), radians(b[2])
        return 2 * radius_km * asin(min(1.0, sqrt(sin((z - y) / 2) ** 2 + cos(y) * cos(z) * sin(radians(b[1] - a[1]) / 2) ** 2)))

    i = 0
    while i < len(points):
        j = i + 1
        while j < len(points) and points[j][0] - points[j - 1][0] <= MAX_GAP_S and km(points[i], points[j]) <= STOP_RADIUS_KM:
            j += 1
        stop = points[j - 1][0] - points[i][0] >= MIN_STOP_S
        if stop:
            yield points[i:j]
        i = j if stop else i + 1


def trip_stops(norm: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Where and how long vehicles stand during trips, from normalized records.

    Where one stop ends decides where the next may begin, so the points of a
    trip are searched in order, in Arrow batches of whole trips.  Of points
    with one time the first delivered counts.
    """

    @F.pandas_udf("array<struct<t: bigint, duration_s: bigint, point_cnt: bigint, lon: double, lat: double>>")
    def stops(t: pd.Series, lon: pd.Series, lat: pd.Series) -> pd.Series:
        found = []
        for trip in zip(t, lon, lat, strict=True):
            at: dict[int, tuple] = {}
            for point in zip(*(a.tolist() for a in trip), strict=True):
                at.setdefault(point[0], point)
            found.append([
                {"t": run[0][0], "duration_s": run[-1][0] - run[0][0], "point_cnt": len(run),
                 "lon": sum(p[1] for p in run) / len(run), "lat": sum(p[2] for p in run) / len(run)}
                for run in _stops(sorted(at.values()), cfg.earth_radius_km)
            ])
        return pd.Series(found)

    points = norm.select("trip_id", "source_file", "devid", row_points(norm).alias("points")).withColumn("points", F.expr("filter(points, p -> p.ok)"))
    return points.select(
        "trip_id", "source_file", "devid", F.posexplode(stops("points.t", "points.lon", "points.lat")).alias("stop_index", "s")
    ).select(
        "trip_id", "stop_index", business_date_of_file("source_file").alias("stat_date"), "devid",
        F.timestamp_seconds(F.col("s.t") - cfg.gps_offset_hours * 3600).alias("biz_start_time"), "s.duration_s", "s.point_cnt", "s.lon", "s.lat",
    )


# ---------------------------------------------------------------- roads

_NUMBER = r"[-+]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][-+]?+[0-9]++)?+"
_PAIR = rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"
#: A line of two or more vertices of two coordinates each.
LINE = rf"(?i)^\s*+LINESTRING\s*+\({_PAIR}(?:,{_PAIR})++\)\s*+$"


def line_length_km(wkt: str, cfg: WarehouseConfig = DEFAULT_CONFIG) -> Column:
    """Length of a WKT line of longitudes and latitudes; NULL for any other text."""
    inside = f"split(regexp_extract({wkt}, '[(]([^)]*)', 1), ',')"
    vertices = f"transform({inside}, v -> transform(split(trim(regexp_replace(v, '[\\\\s]+', ' ')), ' '), x -> CAST(x AS DOUBLE)))"
    km = haversine_sql("s.at[0]", "s.at[1]", "v[0]", "v[1]", cfg.earth_radius_km)
    total = f"""aggregate({vertices}, named_struct('at', CAST(NULL AS ARRAY<DOUBLE>), 'km', 0.0D),
                  (s, v) -> named_struct('at', v, 'km', s.km + coalesce({km}, 0.0D)), s -> s.km)"""
    return F.when(F.col(wkt).rlike(LINE), F.expr(total))


def road_speed_hourly(segments: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Driving speed on each road per day and hour, and in relation to the road's usual speed.

    A step joins adjacent valid segments (matched_segments_clean) of a trip on
    one road.  Texts of geometries are read for such steps only.
    """
    order = Window.partitionBy("trip_id").orderBy("segment_index")
    before = F.lag(F.struct("road_id", "match_ts", "segment_is_valid")).over(order)
    steps = (
        segments.select("trip_id", "segment_index", "source_file", "devid", "road_id", "match_ts", "segment_is_valid", "route_geom_wkt")
        .withColumn("before", before)
        .where("segment_is_valid AND before.segment_is_valid AND road_id = before.road_id")
        .withColumn("hours", (F.col("match_ts") - F.col("before.match_ts")) / 3600.0)
        .where(f"hours > 0 AND match_ts - before.match_ts <= {MAX_GAP_S}")
        .withColumn("km", line_length_km("route_geom_wkt", cfg))
        .where(f"km / hours <= {num(cfg.max_step_speed_kmh)}")
    )
    hourly = steps.groupBy(
        "road_id", business_date_of_file("source_file").alias("stat_date"), business_hour("match_ts", cfg.time_zone).alias("biz_hour")
    ).agg(F.count("*").alias("step_cnt"), F.count_distinct("devid").alias("vehicle_cnt"), F.sum("km").alias("km"), F.sum("hours").alias("hours"))
    road = Window.partitionBy("road_id")
    usual = F.sum("km").over(road) / F.sum("hours").over(road)
    return hourly.withColumn("avg_speed_kmh", F.col("km") / F.col("hours")).withColumn(
        "relative_speed", F.try_divide(F.col("avg_speed_kmh"), usual)
    ).select("road_id", "stat_date", "biz_hour", "step_cnt", "vehicle_cnt", "avg_speed_kmh", "relative_speed")

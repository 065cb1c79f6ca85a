"""Trip features: business time, distance, road and heading measures, endpoints.

Every function takes clean tables and returns a DataFrame keyed by trip (or
by trip and position).  The per-trip aggregates all group on `trip_id`, so
their exchanges line up and the joins of `trip_profile` reuse them.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxiflow.config import DEFAULT_CONFIG, WarehouseConfig
from taxiflow.functions.columns import bands, bands_sql, business_hour_sql, haversine_km, haversine_sql, num, period_sql
from taxiflow.operators.clean import (
    geometry_count,
    geometry_mismatch,
    matched_count,
    point_count,
    route_count,
    trip_reason_flags,
)
from taxiflow.sources.raw import GEOMETRY_COUNT, GPS_ARRAYS, MATCHED_ARRAYS, ROUTE_ARRAYS, business_date_of_file

DISTANCE_LEVELS = ("short", "medium", "long", "extra_long")
SPEED_LEVELS = ("slow", "normal", "fast", "very_fast")
PERIOD_FLAGS = ("night_trip_flag", "morning_peak_trip_flag", "evening_peak_trip_flag", "peak_trip_flag")


def business_time_columns(cfg: WarehouseConfig = DEFAULT_CONFIG) -> list[Column]:
    """Business-time columns computed on a trips_clean row.

    The business instant is the matched time, else the GPS time shifted back
    by the GPS clock offset.  Hours are wall-clock hours in the business time
    zone, independent of the session time zone.
    """
    shift = cfg.gps_offset_hours * 3600
    start = f"coalesce(matched_start_ts, gps_start_ts - {shift})"
    end = f"coalesce(matched_end_ts, gps_end_ts - {shift})"
    start_hour = business_hour_sql(start, cfg.time_zone)
    period = period_sql(start_hour)
    exprs = {
        "stat_date": None,
        "biz_start_time": f"timestamp_seconds({start})",
        "biz_end_time": f"timestamp_seconds({end})",
        "biz_start_hour": start_hour,
        "biz_end_hour": business_hour_sql(end, cfg.time_zone),
        "time_period_type": period,
        "night_trip_flag": f"{period} = 'night'",
        "morning_peak_trip_flag": f"{period} = 'morning_peak'",
        "evening_peak_trip_flag": f"{period} = 'evening_peak'",
        "peak_trip_flag": f"{period} IN ('morning_peak', 'evening_peak')",
        "trip_duration_min": "(gps_end_ts - gps_start_ts) / 60.0D",
    }
    return [
        business_date_of_file("source_file").alias("stat_date") if sql is None else F.expr(sql).alias(name)
        for name, sql in exprs.items()
    ]


def trip_business_time(trips: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per trip: business date (from the file name), start / end time and hour, period, flags, duration."""
    cols = business_time_columns(cfg)
    out = trips.select("trip_id", "devid", "source_file", *cols)
    return out.select(
        "trip_id", "devid", "source_file", "stat_date", "biz_start_time", "biz_end_time",
        "biz_start_hour", "biz_end_hour", "time_period_type", *PERIOD_FLAGS, "trip_duration_min",
    )


def point_measures(points: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distance and endpoints of every trip with GPS rows, in one pass.

    One exchange on `trip_id` serves both the ordering window (each point
    sees the previous position, before any filtering, so invalid points are
    never bridged) and the per-trip aggregate.
    """
    w = Window.partitionBy("trip_id").orderBy("point_index")
    prev = {c: F.lag(c).over(w) for c in ("lon", "lat", "tms", "point_is_valid")}
    stepped = points.select(
        "trip_id", "point_index", "lon", "lat", "tms", "point_is_valid",
        prev["lon"].alias("_plon"), prev["lat"].alias("_plat"),
        prev["tms"].alias("_ptms"), prev["point_is_valid"].alias("_pvalid"),
    )
    dt = (F.col("tms") - F.col("_ptms")).cast("double")
    d = haversine_km("_plon", "_plat", "lon", "lat", cfg.earth_radius_km)
    counts = (
        F.col("point_is_valid") & F.col("_pvalid")
        & (dt > 0) & (dt <= F.lit(cfg.max_step_gap_s))
        & (d / (dt / F.lit(3600.0)) <= F.lit(cfg.max_step_speed_kmh))
    )
    step = F.when(F.coalesce(counts, F.lit(False)), d).otherwise(F.lit(0.0))
    idx = F.col("point_index")
    return stepped.groupBy("trip_id").agg(
        F.sum(step).alias("trip_distance_km"),
        F.min_by("lon", F.when(F.col("lon").isNotNull(), idx)).alias("pickup_lon"),
        F.min_by("lat", F.when(F.col("lat").isNotNull(), idx)).alias("pickup_lat"),
        F.max_by("lon", F.when(F.col("lon").isNotNull(), idx)).alias("dropoff_lon"),
        F.max_by("lat", F.when(F.col("lat").isNotNull(), idx)).alias("dropoff_lat"),
    )


def trip_distance(points: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per trip, the sum of plausible great-circle steps between adjacent GPS points."""
    return point_measures(points, cfg).select("trip_id", "trip_distance_km")


def trip_endpoints(points: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pickup / dropoff coordinates at the first / last position holding each value."""
    return point_measures(points, cfg).select("trip_id", "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat")


def _valid_passes(segments: DataFrame) -> DataFrame:
    return segments.where(F.col("segment_is_valid") & F.col("road_id").isNotNull())


def trip_unique_roads(segments: DataFrame) -> DataFrame:
    """Distinct roads among the valid matched segments of each trip."""
    return _valid_passes(segments).groupBy("trip_id").agg(F.count_distinct("road_id").alias("unique_road_cnt"))


def trip_heading_counts(edges: DataFrame) -> DataFrame:
    """Valid route edges headed exactly 'forward' / 'backward' per trip (no normalization)."""
    return (
        edges.where(F.col("route_edge_is_valid"))
        .groupBy("trip_id")
        .agg(
            F.count_if(F.col("route_heading") == "forward").alias("forward_edge_cnt"),
            F.count_if(F.col("route_heading") == "backward").alias("backward_edge_cnt"),
        )
    )


def road_passes(segments: DataFrame, business: DataFrame) -> DataFrame:
    """One pass per valid matched segment with a road, with its trip's vehicle, date, hour and period."""
    passes = _valid_passes(segments).select("trip_id", "segment_index", "road_id")
    trip = business.select("trip_id", "devid", "stat_date", "biz_start_hour", "time_period_type", *PERIOD_FLAGS)
    return passes.join(trip, "trip_id", "inner").select(
        "trip_id", "segment_index", "road_id", "devid", "stat_date", "biz_start_hour", "time_period_type", *PERIOD_FLAGS
    )


def directed_edges(edges: DataFrame, business: DataFrame) -> DataFrame:
    """Valid route edges with a road id, tagged with the trip's business date.

    The date is that of the daily file, so edges meet the few files, not the
    many trips, and are never shuffled.
    """
    files = business.select("source_file", "stat_date").distinct()
    valid = edges.where(F.col("route_edge_is_valid") & F.col("route_road_id").isNotNull())
    return valid.join(F.broadcast(files), "source_file").select("trip_id", "route_index", "route_road_id", "route_heading", "stat_date")


TRIP_PROFILE_COLUMNS = (
    "trip_id", "devid", "source_file", "stat_date", "biz_start_time", "biz_end_time", "biz_start_hour",
    "biz_end_hour", "time_period_type", "point_count", "matched_segment_count", "route_edge_count",
    "has_matched_segments", "trip_duration_min", "trip_distance_km", "avg_speed_kmh", "unique_road_cnt",
    "road_repeat_ratio", "forward_edge_cnt", "backward_edge_cnt", "forward_edge_ratio", *PERIOD_FLAGS,
    "trip_distance_level", "trip_duration_level", "trip_speed_level",
)


def trip_profile(
    trips: DataFrame,
    points: DataFrame,
    segments: DataFrame,
    edges: DataFrame,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Wide per-trip profile: business time, counts, distance, speed, road and heading measures, levels."""
    return trip_profile_from_parts(
        trips, point_measures(points, cfg), trip_unique_roads(segments), trip_heading_counts(edges), cfg
    )


def trip_profile_from_parts(
    trips: DataFrame,
    measures: DataFrame,
    unique_roads: DataFrame,
    headings: DataFrame,
    cfg: WarehouseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Trip profile from trips_clean and the three per-trip aggregates.

    Measures of trips without GPS, segment or edge rows are 0.  The three
    per-trip aggregates are each hash-partitioned on `trip_id` by their own
    grouping, so only the trip table is shuffled for the joins.
    """
    base = trips.select(
        "trip_id", "devid", "source_file", "point_count", "matched_segment_count", "route_edge_count",
        "has_matched_segments", *business_time_columns(cfg),
    )
    joined = (
        base.join(measures.select("trip_id", "trip_distance_km"), "trip_id", "left")
        .join(unique_roads, "trip_id", "left")
        .join(headings, "trip_id", "left")
    )
    return _profile_columns(joined, cfg)


def _profile_columns(joined: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Speed, ratios and levels of trips that carry their counts; what the measures at hand can't give is left out."""
    km = "coalesce(trip_distance_km, 0.0D)"
    dur = "trip_duration_min"
    fwd, bwd = "coalesce(forward_edge_cnt, 0L)", "coalesce(backward_edge_cnt, 0L)"
    measures = {
        "trip_distance_km": km,
        "avg_speed_kmh": f"CASE WHEN {dur} > 0 THEN {km} / ({dur} / 60.0D) END",
        "unique_road_cnt": "CAST(coalesce(unique_road_cnt, 0) AS BIGINT)",
        "road_repeat_ratio": "CASE WHEN matched_segment_count = 0 THEN 0.0D"
                             " ELSE 1.0D - coalesce(unique_road_cnt, 0) / matched_segment_count END",
        "forward_edge_cnt": f"CAST({fwd} AS BIGINT)",
        "backward_edge_cnt": f"CAST({bwd} AS BIGINT)",
        "forward_edge_ratio": f"try_divide(CAST({fwd} AS DOUBLE), CAST({fwd} + {bwd} AS DOUBLE))",
    }
    given = {"unique_road_cnt": {"unique_road_cnt", "road_repeat_ratio"},
             "forward_edge_cnt": {"forward_edge_cnt", "backward_edge_cnt", "forward_edge_ratio"}}
    absent = {name for source, names in given.items() if source not in joined.columns for name in names}
    measures = {name: sql for name, sql in measures.items() if name not in absent}
    out = joined.select(
        *[c for c in joined.columns if c in TRIP_PROFILE_COLUMNS and c not in measures],
        *[F.expr(sql).alias(name) for name, sql in measures.items()],
    ).select(
        "*",
        bands("trip_distance_km", cfg.distance_cuts, DISTANCE_LEVELS).alias("trip_distance_level"),
        bands("trip_duration_min", cfg.duration_cuts, DISTANCE_LEVELS).alias("trip_duration_level"),
        F.expr(
            "CASE WHEN avg_speed_kmh IS NOT NULL THEN "
            + bands_sql("avg_speed_kmh", cfg.speed_cuts, SPEED_LEVELS, "<") + " END"
        ).alias("trip_speed_level"),
    )
    return out.select(*[c for c in TRIP_PROFILE_COLUMNS if c in out.columns])


# ---------------------------------------------------------------- measures on the trip row
#
# A normalized record holds all points, segments and edges of its trip, so its
# measures are array expressions on that row: no flattening, sorting or join.


_FINITE = "(NOT isnan({0}) AND abs({0}) != double('inf'))"


def row_points(norm: DataFrame) -> Column:
    """GPS positions as (lon, lat, t, ok): coordinates, rounded seconds, and whether the point is valid."""
    lon, lat, tms = (_FINITE.format(f"p.{c}") for c in ("lon", "lat", "tms"))
    return F.expr(
        f"""transform(arrays_zip(lon, lat, tms), p -> named_struct('lon', p.lon, 'lat', p.lat,
              't', CASE WHEN {tms} THEN CAST(bround(p.tms, 0) AS BIGINT) END,
              'ok', coalesce({lon} AND {lat} AND {tms} AND p.lon BETWEEN -180 AND 180 AND p.lat BETWEEN -90 AND 90, false)))"""
    )


def _row_distance(cfg: WarehouseConfig) -> Column:
    km = haversine_sql("a.lon", "a.lat", "b.lon", "b.lat", cfg.earth_radius_km)
    return F.expr(
        f"""aggregate(
              zip_with(slice(_points, 2, greatest(size(_points) - 1, 0)), slice(_points, 1, greatest(size(_points) - 1, 0)),
                (b, a) -> CASE WHEN a.ok AND b.ok AND b.t > a.t AND b.t - a.t <= {num(cfg.max_step_gap_s)}
                               THEN named_struct('km', {km}, 'h', CAST(b.t - a.t AS DOUBLE) / 3600.0D) END),
              0.0D, (sum, s) -> sum + CASE WHEN s.km / s.h <= {num(cfg.max_step_speed_kmh)} THEN s.km ELSE 0.0D END)"""
    )


def _ends(array: str, place: int) -> Column:
    return F.expr(f"try_element_at(filter({array}, x -> {_FINITE.format('x')}), {place})")


def row_passes(norm: DataFrame) -> Column:
    """Roads of the valid matched segments of a trip, by position; NULL where a position is no pass.

    A trip reason or a geometry mismatch makes all its segments invalid.
    Without one, no array is shorter than the others but `roads`, which has no
    road where it ends.
    """
    broken = geometry_mismatch(geometry_count(norm))
    broken = reduce(or_, [flag for flag, _ in trip_reason_flags(norm)], broken)
    return F.when(broken, F.array().cast("array<bigint>")).otherwise(F.col("roads"))


def row_edges() -> Column:
    """Valid route edges of a trip as (route, route_heading); an array shorter than the other makes all invalid."""
    return F.expr(
        """CASE WHEN size(route) = size(route_heading) THEN arrays_zip(route, route_heading)
                ELSE slice(arrays_zip(route, route_heading), 1, 0) END"""
    )


def trip_rows(norm: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per trip with every measure that the arrays of `norm` give, by the names that the profiles use.

    `passes` and `edges` hold the trip's valid roads and route edges.
    """
    has = set(norm.columns)
    matched, routes = {*MATCHED_ARRAYS} <= has, {*ROUTE_ARRAYS} <= has
    passes = matched and {*GPS_ARRAYS} <= has and bool({GEOMETRY_COUNT, "route_geom"} & has)
    staged = norm.select(
        "*",
        *([row_points(norm).alias("_points")] if {*GPS_ARRAYS} <= has else []),
        *([row_passes(norm).alias("passes")] if passes else []),
        *([row_edges().alias("edges")] if routes else []),
    )
    columns = ["trip_id", "devid", "source_file"]
    if "tms" in has and "time" in has:
        columns += business_time_columns(cfg)
    if {*GPS_ARRAYS} <= has:
        columns += [
            point_count().cast("int").alias("point_count"), _row_distance(cfg).alias("trip_distance_km"),
            _ends("lon", 1).alias("pickup_lon"), _ends("lat", 1).alias("pickup_lat"),
            _ends("lon", -1).alias("dropoff_lon"), _ends("lat", -1).alias("dropoff_lat"),
        ]
    if matched and {*GPS_ARRAYS} <= has:
        columns.append((~reduce(or_, [flag for flag, _ in trip_reason_flags(norm)])).alias("is_valid_trip"))
    if matched:
        columns += [matched_count().cast("int").alias("matched_segment_count"), (matched_count() > 0).alias("has_matched_segments")]
    if passes:
        columns += ["passes", F.expr("CAST(size(array_distinct(array_compact(passes))) AS BIGINT)").alias("unique_road_cnt")]
    if routes:
        count = "CAST(size(filter(edges, e -> e.route IS NOT NULL AND e.route_heading = '{}')) AS BIGINT)"
        columns += [
            "edges", route_count().cast("int").alias("route_edge_count"),
            F.expr(count.format("forward")).alias("forward_edge_cnt"), F.expr(count.format("backward")).alias("backward_edge_cnt"),
        ]
    return staged.select(*columns)


def trip_profile_of_rows(rows: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trip profile from `trip_rows`, without the columns that their arrays can't give."""
    return _profile_columns(rows, cfg)


def road_passes_of_rows(rows: DataFrame) -> DataFrame:
    """`road_passes` from `trip_rows`: the passes leave the trip's row with its date, hour and period."""
    trip = ("devid", "stat_date", "biz_start_hour", "time_period_type", *PERIOD_FLAGS)
    return rows.select("trip_id", *trip, F.posexplode("passes").alias("segment_index", "road_id")).where(
        "road_id IS NOT NULL"
    ).select("trip_id", F.col("segment_index").cast("int").alias("segment_index"), "road_id", *trip)


def directed_edges_of_rows(rows: DataFrame) -> DataFrame:
    """`directed_edges` from `trip_rows`."""
    return rows.select(
        "trip_id", business_date_of_file("source_file").alias("stat_date"), F.posexplode("edges").alias("route_index", "_e")
    ).where("_e.route IS NOT NULL").select(
        "trip_id", F.col("route_index").cast("int").alias("route_index"), F.col("_e.route").alias("route_road_id"),
        "_e.route_heading", "stat_date",
    )

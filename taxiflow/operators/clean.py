"""Cleaning and flattening: nested trip records -> five clean tables.

Bad rows are flagged with ordered reason lists, never dropped.  All work is
per trip record: array expressions are evaluated on the trip row, then the
arrays are exploded by position.  Nothing here shuffles.

Reason lists keep first-seen order, hold each reason once, are joined with
';' and are NULL when empty; a row is valid when its list is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxiflow.functions.columns import join_reasons, join_reasons_sql
from taxiflow.sources.raw import GEOMETRY_COUNT


# Trip validity reasons, in the order they are listed.
POINT_LENGTH_MISMATCH = "point_length_mismatch"
MATCHED_LENGTH_MISMATCH = "matched_length_mismatch"
NON_FINITE_COORD = "non_finite_coord"
NON_FINITE_TIME = "non_finite_time"
COORD_OUT_OF_RANGE = "coord_out_of_range"
NON_MONOTONIC_TIME = "non_monotonic_time"
TRIP_REASONS = (
    POINT_LENGTH_MISMATCH,
    MATCHED_LENGTH_MISMATCH,
    NON_FINITE_COORD,
    NON_FINITE_TIME,
    COORD_OUT_OF_RANGE,
    NON_MONOTONIC_TIME,
)
ROUTE_GEOM_LENGTH_MISMATCH = "route_geom_length_mismatch"
ROUTE_HEADING_LENGTH_MISMATCH = "route_heading_length_mismatch"
MISSING_ROUTE_HEADING = "missing_route_heading"
MISSING_ROUTE_ROAD_ID = "missing_route_road_id"


def _finite_elem(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def normalize_raw(raw: DataFrame) -> DataFrame:
    """Coerce raw arrays to clean types.

    NULL arrays become empty; NULL elements of lon / lat / tms / frac become
    NaN; roads / time / route keep NULL elements; NULL text elements are
    removed from route_heading / route_geom (other text is kept exactly).
    Adds first / last GPS and matched epochs with UTC timestamp twins.  Arrays
    that `raw` lacks are left out, with what is computed from them.
    """
    def floats(c: str) -> str:
        return f"transform(coalesce({c}, CAST(array() AS ARRAY<DOUBLE>)), x -> coalesce(x, double('NaN')))"

    def longs(c: str) -> str:
        return f"coalesce({c}, CAST(array() AS ARRAY<BIGINT>))"

    def texts(c: str) -> str:
        return f"array_compact(coalesce({c}, CAST(array() AS ARRAY<STRING>)))"

    arrays = {
        "lon": floats("lon"), "lat": floats("lat"), "tms": floats("tms"),
        "roads": longs("roads"), "time": longs("time"), "frac": floats("frac"), "route": longs("route"),
        "route_heading": texts("route_heading"), "route_geom": texts("route_geom"),
    }
    kept = [F.expr(sql).alias(name) for name, sql in arrays.items() if name in raw.columns]
    counts = [c for c in (GEOMETRY_COUNT,) if c in raw.columns]
    norm = raw.select("trip_id", "source_file", "devid", *kept, *counts)

    def epoch(element: str) -> str:
        # Epoch seconds rounded half to even; NULL unless finite.
        return f"CASE WHEN NOT isnan({element}) AND abs({element}) != double('inf') THEN CAST(bround({element}, 0) AS BIGINT) END"

    twins = {
        "gps_start_ts": epoch("try_element_at(tms, 1)"),
        "gps_end_ts": epoch("try_element_at(tms, -1)"),
        "gps_start_time_utc": "timestamp_seconds(gps_start_ts)",
        "gps_end_time_utc": "timestamp_seconds(gps_end_ts)",
        "matched_start_ts": "try_element_at(time, 1)",
        "matched_end_ts": "try_element_at(time, -1)",
        "matched_start_time_utc": "timestamp_seconds(try_element_at(time, 1))",
        "matched_end_time_utc": "timestamp_seconds(try_element_at(time, -1))",
    }
    given = {"gps": "tms" in raw.columns, "matched": "time" in raw.columns}
    twins = {name: sql for name, sql in twins.items() if given[name.split("_")[0]]}
    first = [name for name in ("gps_start_ts", "gps_end_ts") if name in twins]
    with_epochs = norm.select("*", *[F.expr(twins[name]).alias(name) for name in first])
    return with_epochs.select(
        *norm.columns, *first, *[F.expr(sql).alias(name) for name, sql in twins.items() if name not in first]
    )


# The length of each array family: the longest of its parallel arrays
# (`route_geom` is not part of the route family).
POINT_COUNT_SQL = "greatest(size(lon), size(lat), size(tms))"
MATCHED_COUNT_SQL = "greatest(size(roads), size(time), size(frac))"
ROUTE_COUNT_SQL = "greatest(size(route), size(route_heading))"


def point_count() -> Column:
    return F.expr(POINT_COUNT_SQL)


def matched_count() -> Column:
    return F.expr(MATCHED_COUNT_SQL)


def route_count() -> Column:
    return F.expr(ROUTE_COUNT_SQL)


def _has_not_finite_sql(arr: str) -> str:
    return " OR ".join(f"array_contains({arr}, double('{x}'))" for x in ("NaN", "inf", "-inf"))


def _adjacent_break_sql(arr: str, missing_breaks: str) -> str:
    """Some adjacent pair of `arr` has the later element not >= the earlier.

    `missing_breaks` is the SQL test (over `a`, `b`) of a pair whose values
    cannot be compared and therefore break the order.
    """
    tail = f"slice({arr}, 2, greatest(size({arr}) - 1, 0))"
    head = f"slice({arr}, 1, greatest(size({arr}) - 1, 0))"
    return f"exists(zip_with({tail}, {head}, (b, a) -> {missing_breaks} OR b < a), broken -> broken)"


# The six trip checks over normalized arrays, as Spark SQL, in reason order.
# NULL elements of lon / lat / tms / frac are NaN after normalization; NULL
# elements of time stay NULL.  A NaN (or NULL time) breaks monotonic order;
# NaN is never out of range, infinities are.
TRIP_CHECKS_SQL = (
    (POINT_LENGTH_MISMATCH, f"size(lat) < {POINT_COUNT_SQL} OR size(tms) < {POINT_COUNT_SQL}"),
    (MATCHED_LENGTH_MISMATCH, f"size(time) < {MATCHED_COUNT_SQL} OR size(frac) < {MATCHED_COUNT_SQL}"),
    (NON_FINITE_COORD, f"{_has_not_finite_sql('lon')} OR {_has_not_finite_sql('lat')}"),
    (NON_FINITE_TIME, f"{_has_not_finite_sql('tms')} OR exists(time, x -> x IS NULL)"),
    (
        COORD_OUT_OF_RANGE,
        "size(lon) > 0 AND (exists(lon, x -> NOT isnan(x) AND (x < -180 OR x > 180))"
        " OR exists(lat, x -> NOT isnan(x) AND (x < -90 OR x > 90)))",
    ),
    (
        NON_MONOTONIC_TIME,
        _adjacent_break_sql("tms", "isnan(a) OR isnan(b)") + " OR "
        + _adjacent_break_sql("time", "a IS NULL OR b IS NULL"),
    ),
)


# Optional column of normalized records with the reasons of the trip, from `with_trip_reasons`.
REASONS_FOUND = "trip_reasons"


def with_trip_reasons(norm: DataFrame) -> DataFrame:
    """`norm` with the reasons of each trip, for tables written of it: they needn't check the arrays again."""
    return norm.select("*", _trip_reason_array(norm).alias(REASONS_FOUND))


def trip_reason_flags(norm: DataFrame) -> list[tuple[Column, str]]:
    """The six trip-level checks, in reason order, over normalized arrays or as found before."""
    if REASONS_FOUND in norm.columns:
        return [(F.array_contains(REASONS_FOUND, label), label) for label in TRIP_REASONS]
    return [(F.expr(cond), label) for label, cond in TRIP_CHECKS_SQL]


def _trip_reason_array(norm: DataFrame) -> Column:
    if REASONS_FOUND in norm.columns:
        return F.col(REASONS_FOUND)
    parts = [F.when(flag, F.lit(label)) for flag, label in trip_reason_flags(norm)]
    return F.array_compact(F.array(*parts))


def validate_trips(norm: DataFrame) -> DataFrame:
    """Ordered validity reasons and verdict of each trip."""
    reasons = join_reasons(trip_reason_flags(norm))
    return norm.select("trip_id", reasons.isNull().alias("is_valid_trip"), reasons.alias("invalid_reason"))


def _nan_free_min_max(arr: str) -> tuple[Column, Column]:
    kept = F.filter(arr, lambda x: ~F.isnan(x))
    return F.array_min(kept), F.array_max(kept)


def trips_clean(norm: DataFrame) -> DataFrame:
    """One clean row per trip: counts, first / last times, bounding box, verdict."""
    reasons = join_reasons(trip_reason_flags(norm))
    lon_min, lon_max = _nan_free_min_max("lon")
    lat_min, lat_max = _nan_free_min_max("lat")
    m = matched_count()
    return norm.select(
        "source_file",
        "trip_id",
        "devid",
        point_count().cast("int").alias("point_count"),
        m.cast("int").alias("matched_segment_count"),
        route_count().cast("int").alias("route_edge_count"),
        "gps_start_ts",
        "gps_end_ts",
        "gps_start_time_utc",
        "gps_end_time_utc",
        "matched_start_ts",
        "matched_end_ts",
        "matched_start_time_utc",
        "matched_end_time_utc",
        (m > 0).alias("has_matched_segments"),
        reasons.isNull().alias("is_valid_trip"),
        reasons.alias("invalid_reason"),
        lon_min.alias("lon_min"),
        lon_max.alias("lon_max"),
        lat_min.alias("lat_min"),
        lat_max.alias("lat_max"),
    )


def gps_points_clean(norm: DataFrame) -> DataFrame:
    """One row per GPS position 0..P-1 with point-level reasons.

    A shorter array is absent at later positions.  Trip reasons are not
    inherited.  Non-finite coordinates are stored as NULL.

    The three arrays are zipped before the explode, so each output row holds
    its own three values only, never copies of the trip's whole arrays.
    After normalization a NULL element can only mean "absent" (NULL values
    became NaN), so the zip's padding is how a short array shows.
    """
    per_trip = norm.select("source_file", "trip_id", "devid", F.arrays_zip("lon", "lat", "tms").alias("_points"))
    exploded = per_trip.select("source_file", "trip_id", "devid", F.posexplode("_points").alias("point_index", "_p"))
    finite = "(NOT isnan({0}) AND abs({0}) != double('inf'))"
    lon_ok = f"(_p.lon IS NOT NULL AND {finite.format('_p.lon')})"
    lat_ok = f"(_p.lat IS NOT NULL AND {finite.format('_p.lat')})"
    tms_ok = f"(_p.tms IS NOT NULL AND {finite.format('_p.tms')})"
    coord_absent = "(_p.lon IS NULL OR _p.lat IS NULL)"
    reasons = join_reasons_sql(
        [
            (coord_absent, POINT_LENGTH_MISMATCH),
            (f"NOT {lon_ok} OR NOT {lat_ok}", NON_FINITE_COORD),
            (f"({lon_ok} AND (_p.lon < -180 OR _p.lon > 180)) OR ({lat_ok} AND (_p.lat < -90 OR _p.lat > 90))",
             COORD_OUT_OF_RANGE),
            (f"NOT {tms_ok}", NON_FINITE_TIME),
            (f"_p.tms IS NULL AND NOT {coord_absent}", POINT_LENGTH_MISMATCH),
        ]
    )
    tms_value = f"CASE WHEN {tms_ok} THEN CAST(bround(_p.tms, 0) AS BIGINT) END"
    columns = {
        "point_index": "CAST(point_index AS INT)",
        "lon": f"CASE WHEN {lon_ok} THEN _p.lon END",
        "lat": f"CASE WHEN {lat_ok} THEN _p.lat END",
        "tms": tms_value,
        "gps_time_utc": f"timestamp_seconds({tms_value})",
        "point_is_valid": f"({reasons}) IS NULL",
        "point_invalid_reason": reasons,
    }
    return exploded.select("source_file", "trip_id", "devid", *[F.expr(sql).alias(n) for n, sql in columns.items()])


def route_edges_clean(norm: DataFrame) -> DataFrame:
    """One row per route edge 0..E-1; heading text is carried unchanged.

    Road ids and headings are zipped before the explode (one pair per row).
    Headings hold no NULL after normalization, so a NULL heading is an
    absent one; an absent and a NULL road id both count as missing.
    """
    per_trip = norm.select(
        "source_file", "trip_id", "devid",
        (F.size("route") != F.size("route_heading")).alias("_len_mismatch"),
        F.arrays_zip("route", "route_heading").alias("_edges"),
    )
    exploded = per_trip.select(
        "source_file", "trip_id", "devid", "_len_mismatch",
        F.posexplode("_edges").alias("route_index", "_e"),
    )
    road = F.col("_e.route")
    heading = F.col("_e.route_heading")
    reasons = join_reasons(
        [
            (F.col("_len_mismatch"), ROUTE_HEADING_LENGTH_MISMATCH),
            (heading.isNull(), MISSING_ROUTE_HEADING),
            (road.isNull(), MISSING_ROUTE_ROAD_ID),
        ]
    )
    return exploded.select(
        "source_file",
        "trip_id",
        "devid",
        F.col("route_index").cast("int").alias("route_index"),
        road.alias("route_road_id"),
        heading.alias("route_heading"),
        reasons.isNull().alias("route_edge_is_valid"),
        reasons.alias("route_edge_invalid_reason"),
    )


def route_geometries_clean(norm: DataFrame) -> DataFrame:
    """One row per WKT string (NULL elements already removed); WKT is never parsed."""
    return norm.select(
        "source_file", "trip_id", "devid", F.posexplode("route_geom").alias("route_geom_index", "route_geom_wkt")
    ).select(
        "source_file",
        "trip_id",
        "devid",
        F.col("route_geom_index").cast("int").alias("route_geom_index"),
        "route_geom_wkt",
        F.lit(True).alias("route_geom_is_valid"),
        F.lit(None).cast("string").alias("route_geom_invalid_reason"),
    )


def geometry_count(norm: DataFrame) -> Column:
    """Number of geometry texts of a trip, whether the texts are there or only counted."""
    return F.col(GEOMETRY_COUNT) if GEOMETRY_COUNT in norm.columns else F.size("route_geom")


def geometry_offset() -> Column:
    """How segment i finds its geometry: element i - offset.

    For n matched segments and g geometries: g = 0 -> no geometry (NULL
    offset, no mismatch); g = n -> offset 0; g = n - 1 -> offset 1 (segment 0
    has none); any other count -> NULL offset and a mismatch.
    """
    n, g = matched_count(), F.size("route_geom")
    return F.when(g == 0, F.lit(None).cast("int")).when(g == n, F.lit(0)).when(g == n - 1, F.lit(1))


def geometry_mismatch(g: Column) -> Column:
    """True for a matched trip whose number `g` of geometries cannot be aligned."""
    n = matched_count()
    return (n > 0) & (g != 0) & (g != n) & (g != n - 1)


def aligned_geometries() -> Column:
    """Per-segment geometry strings as one array of exactly n elements.

    Element i is the geometry of matched segment i: the geometry array as is
    (g = n), shifted by one behind a NULL (g = n - 1), or all NULL (no
    geometry, or counts that cannot be aligned).  Built on the trip row, so
    the explode that follows hands each segment its own string only.
    """
    n = matched_count()
    offset = geometry_offset()
    g = F.col("route_geom")
    null_text = F.lit(None).cast("string")
    shifted = (
        F.when(offset == 0, g)
        .when(offset == 1, F.concat(F.array(null_text), g))
        .otherwise(F.array().cast("array<string>"))
    )
    pad = F.greatest(n - F.size(shifted), F.lit(0))
    return F.concat(shifted, F.array_repeat(null_text, pad.cast("int")))


def align_route_geometry(norm: DataFrame) -> DataFrame:
    """Geometry string of every matched segment, and whether the trip mismatches."""
    per_trip = norm.select("trip_id", geometry_mismatch(geometry_count(norm)).alias("geom_mismatch"), aligned_geometries().alias("_wkts"))
    exploded = per_trip.select("trip_id", "geom_mismatch", F.posexplode("_wkts").alias("segment_index", "_wkt"))
    return exploded.select(
        "trip_id",
        F.col("segment_index").cast("int").alias("segment_index"),
        F.nullif(F.col("_wkt"), F.lit("")).alias("route_geom_wkt"),
        "geom_mismatch",
    )


def matched_segments_clean(norm: DataFrame) -> DataFrame:
    """One row per matched segment 0..n-1; unmatched trips give none.

    A segment carries every trip reason, then the geometry mismatch, then a
    length mismatch when one of road / time / frac is absent at its position.
    A bad frac value alone does not invalidate the segment.

    Where only the number of geometries is known, `route_geom_wkt` is NULL.

    Roads, times, fractions and aligned geometries are zipped on the trip row
    and exploded together; only the three array sizes travel along as
    scalars to tell an absent element from a NULL one.
    """
    wkts = aligned_geometries() if "route_geom" in norm.columns else F.array().cast("array<string>")
    trip_reasons = F.concat(
        _trip_reason_array(norm),
        F.array(F.when(geometry_mismatch(geometry_count(norm)), F.lit(ROUTE_GEOM_LENGTH_MISMATCH))),
    )
    base = F.array_distinct(F.array_compact(trip_reasons))
    with_len = F.array_distinct(F.concat(base, F.array(F.lit(MATCHED_LENGTH_MISMATCH))))
    # Trip-level values are computed on the trip row first: expressions
    # written next to a generator are evaluated after it, on every output row.
    per_trip = norm.select(
        "source_file", "trip_id", "devid",
        F.size("roads").alias("_nr"), F.size("time").alias("_nt"), F.size("frac").alias("_nf"),
        F.nullif(F.array_join(base, ";"), F.lit("")).alias("_reason"),
        F.array_join(with_len, ";").alias("_reason_absent"),
        F.arrays_zip(
            F.col("roads").alias("road"), F.col("time").alias("ts"), F.col("frac").alias("frac"),
            wkts.alias("wkt"),
        ).alias("_segments"),
    )
    exploded = per_trip.select(
        "source_file", "trip_id", "devid", "_nr", "_nt", "_nf", "_reason", "_reason_absent",
        F.posexplode("_segments").alias("segment_index", "_s"),
    )
    i = F.col("segment_index")
    road, ts, frac = F.col("_s.road"), F.col("_s.ts"), F.col("_s.frac")
    absent = (i >= F.col("_nr")) | (i >= F.col("_nt")) | (i >= F.col("_nf"))
    reason = F.when(absent, F.col("_reason_absent")).otherwise(F.col("_reason"))
    frac_value = F.when(~F.isnan(frac), frac)
    frac_clipped = F.when(_finite_elem(frac), F.least(F.greatest(frac, F.lit(0.0)), F.lit(1.0)))
    return exploded.select(
        "source_file",
        "trip_id",
        "devid",
        i.cast("int").alias("segment_index"),
        road.alias("road_id"),
        ts.alias("match_ts"),
        F.timestamp_seconds(ts).alias("match_time_utc"),
        frac_value.alias("frac"),
        frac_clipped.alias("frac_clipped"),
        F.lit(False).alias("is_frac_imputed"),
        F.nullif(F.col("_s.wkt"), F.lit("")).alias("route_geom_wkt"),
        reason.isNull().alias("segment_is_valid"),
        reason.alias("segment_invalid_reason"),
    )


CLEAN_TABLES = ("trips_clean", "gps_points_clean", "matched_segments_clean", "route_edges_clean", "route_geometries_clean")


def clean_tables(norm: DataFrame) -> dict[str, DataFrame]:
    """The five clean tables of a normalized trip set."""
    return {
        "trips_clean": trips_clean(norm),
        "gps_points_clean": gps_points_clean(norm),
        "matched_segments_clean": matched_segments_clean(norm),
        "route_edges_clean": route_edges_clean(norm),
        "route_geometries_clean": route_geometries_clean(norm),
    }


# Counters of the cleaning report, in report order.
REPORT_COUNTERS = (
    "total_trips",
    "valid_trips",
    "invalid_trips",
    "empty_matched_trips",
    "total_points",
    "total_segments",
    "total_route_edges",
    "total_route_geometries",
    "frac_missing",
    "frac_out_of_range",
) + TRIP_REASONS + (ROUTE_GEOM_LENGTH_MISMATCH,)


def cleaning_report(norm: DataFrame) -> DataFrame:
    """Seventeen cleaning counters per daily file and in total, in long form.

    Every counter is computed on the trip row from array sizes, so the report
    needs no explode: one scan and a tiny per-file aggregate.  The total rows
    (source_file NULL) come from `rollup`.
    """
    flags = trip_reason_flags(norm)
    any_reason = flags[0][0]
    for flag, _ in flags[1:]:
        any_reason = any_reason | flag
    m = matched_count()
    finite_frac = F.size(F.filter("frac", _finite_elem))
    frac_oor = F.size(F.filter("frac", lambda x: _finite_elem(x) & ((x < 0) | (x > 1))))
    per_trip = norm.select(
        "source_file",
        F.lit(1).alias("total_trips"),
        F.when(~any_reason, 1).otherwise(0).alias("valid_trips"),
        F.when(any_reason, 1).otherwise(0).alias("invalid_trips"),
        F.when(m == 0, 1).otherwise(0).alias("empty_matched_trips"),
        point_count().alias("total_points"),
        m.alias("total_segments"),
        route_count().alias("total_route_edges"),
        geometry_count(norm).alias("total_route_geometries"),
        (m - finite_frac).alias("frac_missing"),
        frac_oor.alias("frac_out_of_range"),
        *[F.when(flag, 1).otherwise(0).alias(label) for flag, label in flags],
        F.when(geometry_mismatch(geometry_count(norm)), 1).otherwise(0).alias(ROUTE_GEOM_LENGTH_MISMATCH),
    )
    totals = per_trip.rollup("source_file").agg(
        F.grouping_id().alias("_gid"), *[F.sum(c).cast("long").alias(c) for c in REPORT_COUNTERS]
    )
    long = totals.select(
        F.when(F.col("_gid") == 0, F.col("source_file")).alias("source_file"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("value")) for c in REPORT_COUNTERS])
        ).alias("_kv"),
    )
    return long.select("source_file", "_kv.counter", "_kv.value")


def invalid_reason_distribution(trips: DataFrame) -> DataFrame:
    """Trips per validity reason; a trip counts once for each reason it has."""
    return (
        trips.where(F.col("invalid_reason").isNotNull())
        .select(F.explode(F.array_distinct(F.split("invalid_reason", ";"))).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("trip_cnt"))
    )


def trip_size_distribution(trips: DataFrame) -> DataFrame:
    """Count, min, exact interpolated p50 / p95, max and mean of points and segments per trip.

    Exact `percentile` keeps one counter per distinct value; per-trip counts
    have few distinct values, so its buffer stays small at any scale.
    """
    long = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("point_count").alias("measure"), F.col("point_count").cast("double").alias("v")),
                F.struct(
                    F.lit("matched_segment_count").alias("measure"),
                    F.col("matched_segment_count").cast("double").alias("v"),
                ),
            )
        ).alias("_m")
    ).select("_m.measure", "_m.v")
    return long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("trip_cnt"),
        F.min("v").alias("min_value"),
        F.percentile("v", 0.5).alias("p50"),
        F.percentile("v", 0.95).alias("p95"),
        F.max("v").alias("max_value"),
        F.avg("v").alias("mean_value"),
    )

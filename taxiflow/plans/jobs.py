"""Runnable jobs: one function per warehouse query, each taking (spark, data_dir).

`data_dir` is a folder holding the raw deliveries as `taxi_trips.parquet`
(nested trip records), `trip_records_json.parquet` (JSON Lines records) and
`row_expectations.parquet`.  Every job reads those tables.  Clean tables,
profiles, reports of checks and whole layers are written under the session's
shared checkpoint folder, replacing an earlier run's, and returned as read
back; the other jobs return lazy DataFrames.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.config import DEFAULT_CONFIG
from taxiflow.operators import forecast, lookups, profiles, routes, services, trips
from taxiflow.plans import late, layers
from taxiflow.plans.warehouse import TripRowChain, TripWarehouse
from taxiflow.sources.json_records import ingest_json_trip_records as parse_json_lines
from taxiflow.sources.raw import (
    ALL_ARRAYS,
    GEOMETRY_COUNT,
    GPS_ARRAYS,
    MATCHED_ARRAYS,
    ROUTE_ARRAYS,
    WITHOUT_GEOMETRIES,
)
from taxiflow.sources.raw import cap_trips_per_file as cap_per_file
from taxiflow.sources.raw import read_raw_trips as scan_raw_trips
from taxiflow.sources.raw import read_trip_table, with_trip_identity
from taxiflow.sources.staging import shared_root, staged
from taxiflow.streaming import pickup_demand

RAW_TRIPS = "taxi_trips"
JSON_RECORDS = "trip_records_json"
EXPECTATIONS = "row_expectations"

# What groups of jobs read of a record: its times, its times and positions, and what tells the valid passes.
TIMES = ("tms", "time")
POSITIONS = (*GPS_ARRAYS, "time")
PASSES = (*GPS_ARRAYS, *MATCHED_ARRAYS, GEOMETRY_COUNT)

# Parameters of the jobs that take them.
SMOKE_TRIPS_PER_FILE = 20
WIDE_COVERAGE_MIN_ROADS = 20
WIDE_COVERAGE_MIN_TRIPS = 3


def _table(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _raw(spark: SparkSession, data_dir: str, arrays: Sequence[str] = ALL_ARRAYS) -> DataFrame:
    return scan_raw_trips(spark, _table(data_dir, RAW_TRIPS), arrays=arrays)


def _warehouse(spark: SparkSession, data_dir: str, arrays: Sequence[str] = ALL_ARRAYS) -> TripWarehouse:
    """Clean tables over the raw trips, which are read and shuffled with the given arrays only."""
    return TripWarehouse(_raw(spark, data_dir, arrays), DEFAULT_CONFIG)


def _chain(spark: SparkSession, data_dir: str, arrays: Sequence[str] = WITHOUT_GEOMETRIES) -> TripRowChain:
    """Everything after the clean tables, over raw trips read and shuffled once with the given arrays only."""
    return TripRowChain(_warehouse(spark, data_dir, arrays))


def _expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_table(data_dir, EXPECTATIONS))


def _output_root(spark: SparkSession, data_dir: str, delivery: str) -> str:
    """Warehouse folder for one input folder and delivery, under the shared checkpoint folder."""
    path = data_dir.rstrip("/")
    tag = f"{re.sub('[^A-Za-z0-9.]+', '_', path)[-60:]}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    return f"{shared_root(spark)}/taxiflow_warehouse/{tag}/{delivery}"


def _saved(spark: SparkSession, data_dir: str, name: str, table: DataFrame) -> DataFrame:
    """`table` written as a table of its own and read back."""
    path = layers.write_table(table, _output_root(spark, data_dir, "tables"), name)
    return spark.read.schema(table.schema).parquet(path)


def _report_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A report of checks that a layer build saved as JSON."""
    return spark.read.schema(layers.REPORT_SCHEMAS[name]).json(f"{root}/reports/{name}")


# ---------------------------------------------------------------- sources


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw trip records with trip_id and business date."""
    return _raw(spark, data_dir)


def cap_trips_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first trips (by record number) of each daily file, for smoke runs."""
    raw = read_trip_table(spark, _table(data_dir, RAW_TRIPS))
    return cap_per_file(raw, SMOKE_TRIPS_PER_FILE)


def json_trip_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(parsed records, quarantined lines) of the JSON Lines delivery."""
    return parse_json_lines(spark.read.parquet(_table(data_dir, JSON_RECORDS)))


def ingest_json_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed JSON Lines trip records, written as a raw trip table with the rejected lines beside it."""
    return spark.read.parquet(_write_json_delivery(spark, data_dir, _output_root(spark, data_dir, "json")))


def json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the JSON Lines delivery that are no trip record, for repair."""
    return json_trip_records(spark, data_dir)[1]


def _write_json_delivery(spark: SparkSession, data_dir: str, root: str) -> str:
    records, quarantine = json_trip_records(spark, data_dir)
    layers.write_table(quarantine, root, "raw/quarantine")
    return layers.write_table(records, root, "raw/trip_records")


# ---------------------------------------------------------------- clean tables


def normalize_raw(spark, data_dir):
    return _warehouse(spark, data_dir).normalized


def validate_trips(spark, data_dir):
    return _warehouse(spark, data_dir, GPS_ARRAYS + MATCHED_ARRAYS).validity


def trips_clean(spark, data_dir):
    return _saved(spark, data_dir, "trips_clean", _warehouse(spark, data_dir, GPS_ARRAYS + MATCHED_ARRAYS + ROUTE_ARRAYS).trips_clean)


def gps_points_clean(spark, data_dir):
    return _saved(spark, data_dir, "gps_points_clean", _warehouse(spark, data_dir, GPS_ARRAYS).gps_points_clean)


def route_edges_clean(spark, data_dir):
    return _saved(spark, data_dir, "route_edges_clean", _warehouse(spark, data_dir, ROUTE_ARRAYS).route_edges_clean)


def route_geometries_clean(spark, data_dir):
    return _saved(spark, data_dir, "route_geometries_clean", _warehouse(spark, data_dir, ("route_geom",)).route_geometries_clean)


def align_route_geometry(spark, data_dir):
    return _warehouse(spark, data_dir, (*MATCHED_ARRAYS, "route_geom")).aligned_geometry


def matched_segments_clean(spark, data_dir):
    return _saved(spark, data_dir, "matched_segments_clean", _warehouse(spark, data_dir, (*GPS_ARRAYS, *MATCHED_ARRAYS, "route_geom")).matched_segments_clean)


def cleaning_report(spark, data_dir):
    """Cleaning counters, saved as JSON."""
    root = _output_root(spark, data_dir, "tables")
    layers.export_report(_warehouse(spark, data_dir, WITHOUT_GEOMETRIES).cleaning_report, f"{root}/reports/cleaning_report")
    return _report_of(spark, root, "cleaning_report")


def invalid_reason_distribution(spark, data_dir):
    return _warehouse(spark, data_dir, GPS_ARRAYS + MATCHED_ARRAYS + ROUTE_ARRAYS).invalid_reason_distribution


def trip_size_distribution(spark, data_dir):
    return _warehouse(spark, data_dir, GPS_ARRAYS + MATCHED_ARRAYS + ROUTE_ARRAYS).trip_size_distribution


# ---------------------------------------------------------------- trip features and profiles


def trip_business_time(spark, data_dir):
    return _chain(spark, data_dir, TIMES).trip_business_time


def trip_distance(spark, data_dir):
    return _chain(spark, data_dir, POSITIONS).trip_distance


def trip_unique_roads(spark, data_dir):
    return _chain(spark, data_dir, PASSES).trip_unique_roads


def trip_heading_counts(spark, data_dir):
    return trips.trip_heading_counts(_warehouse(spark, data_dir, ROUTE_ARRAYS).route_edges_clean)


def trip_endpoints(spark, data_dir):
    return _chain(spark, data_dir, POSITIONS).trip_endpoints


def road_passes(spark, data_dir):
    return _chain(spark, data_dir, PASSES).road_passes


def directed_edges(spark, data_dir):
    return _chain(spark, data_dir, ROUTE_ARRAYS).directed_edges


def trip_profile(spark, data_dir):
    return _saved(spark, data_dir, "trip_profile", _chain(spark, data_dir).trip_profile)


def road_coverage(spark, data_dir):
    return _chain(spark, data_dir, PASSES).road_coverage


def dominant_period(spark, data_dir):
    return profiles.dominant_period(_chain(spark, data_dir, TIMES).trip_business_time)


def vehicle_day_profile(spark, data_dir):
    return _saved(spark, data_dir, "vehicle_day_profile", _chain(spark, data_dir, PASSES).vehicle_day_profile)


def vehicle_5d_profile(spark, data_dir):
    return _saved(spark, data_dir, "vehicle_5d_profile", _chain(spark, data_dir, PASSES).vehicle_5d_profile)


def vehicle_road_preference(spark, data_dir):
    return _saved(spark, data_dir, "vehicle_road_preference", _chain(spark, data_dir, PASSES).vehicle_road_preference)


def road_day_traffic(spark, data_dir):
    return _chain(spark, data_dir, PASSES).road_day_traffic


def road_day_direction(spark, data_dir):
    return _chain(spark, data_dir, ROUTE_ARRAYS).road_day_direction


def road_day_profile(spark, data_dir):
    return _saved(spark, data_dir, "road_day_profile", _chain(spark, data_dir).road_day_profile)


def time_slot_profile(spark, data_dir):
    return _saved(spark, data_dir, "time_slot_profile", _chain(spark, data_dir, PASSES).time_slot_profile)


def od_grid_events(spark, data_dir):
    return _chain(spark, data_dir, POSITIONS).od_grid_events


def region_grid_profile(spark, data_dir):
    return _saved(spark, data_dir, "region_grid_profile", _chain(spark, data_dir, POSITIONS).region_grid_profile)


def profile_checks(spark, data_dir):
    """Invariants of the written profiles, from the report that their build saves."""
    build_profile_layer(spark, data_dir)
    return _report_of(spark, _output_root(spark, data_dir, "trips"), "profile_checks")


def row_count_checks(spark, data_dir):
    """Rows of every written clean table and profile against the expected counts, from the report of their build."""
    build_profile_layer(spark, data_dir)
    return _report_of(spark, _output_root(spark, data_dir, "trips"), "row_count_checks")


# ---------------------------------------------------------------- lookups


def daily_moving_speed(spark, data_dir):
    return _chain(spark, data_dir, PASSES).daily_moving_speed()


def wide_coverage_vehicles(spark, data_dir):
    return _chain(spark, data_dir, PASSES).wide_coverage_vehicles(WIDE_COVERAGE_MIN_ROADS, WIDE_COVERAGE_MIN_TRIPS)


def sustained_core_vehicles(spark, data_dir):
    return _chain(spark, data_dir, PASSES).sustained_core_vehicles()


def trips_by_gps_date(spark, data_dir):
    return lookups.trips_by_gps_date(_warehouse(spark, data_dir, ("tms",)).normalized)


def vehicle_road_counts(spark, data_dir):
    return lookups.vehicle_road_counts(_warehouse(spark, data_dir, (*GPS_ARRAYS, *MATCHED_ARRAYS, GEOMETRY_COUNT)).matched_segments_clean)


def vehicle_gps_day_mismatch(spark, data_dir):
    """Per daily file, trips and vehicles whose GPS start is on another date than the business date."""
    return lookups.vehicle_gps_day_mismatch(_warehouse(spark, data_dir, ("tms",)).normalized)


def late_start_trips_daily(spark, data_dir):
    """Per business day, trips whose local start date is not the file's business date."""
    return lookups.late_start_trips_daily(_chain(spark, data_dir, TIMES).trip_business_time, DEFAULT_CONFIG.gps_offset_hours)


# ---------------------------------------------------------------- tables behind the dashboard's services


def od_flow_daily(spark, data_dir):
    """Trips between map cells per business day."""
    return services.od_flow_daily(_chain(spark, data_dir, POSITIONS).rows)


def order_length_by_cell(spark, data_dir):
    """Where short and long trips start, by time period."""
    return services.order_length_by_cell(_chain(spark, data_dir, POSITIONS).rows)


def demand_areas(spark, data_dir):
    """Map cells grouped around local demand peaks."""
    return services.demand_areas(_chain(spark, data_dir, POSITIONS).od_grid_events)


def area_driver_ranking(spark, data_dir):
    """Vehicles ranked by pickups within each demand area."""
    chain = _chain(spark, data_dir, POSITIONS)
    return services.area_driver_ranking(chain.rows, services.demand_areas(chain.od_grid_events))


def vehicle_utilization_daily(spark, data_dir):
    """Time on trips and idle time of each vehicle-day."""
    return services.vehicle_utilization_daily(_chain(spark, data_dir, TIMES).trip_business_time)


def trip_replay_minutes(spark, data_dir):
    """Position of every trip at each full minute."""
    return services.trip_replay_minutes(_warehouse(spark, data_dir, GPS_ARRAYS).gps_points_clean)


def road_speed_hourly(spark, data_dir):
    """Driving speed on each road per day and hour."""
    return services.road_speed_hourly(_warehouse(spark, data_dir, (*GPS_ARRAYS, *MATCHED_ARRAYS, "route_geom")).matched_segments_clean)


def trip_stops(spark, data_dir):
    """Where and how long vehicles stand during trips."""
    return services.trip_stops(_warehouse(spark, data_dir, GPS_ARRAYS).normalized)


def trip_detours(spark, data_dir):
    """Distance of each trip against that of other trips between the same places."""
    return routes.trip_detours(_chain(spark, data_dir, GPS_ARRAYS + MATCHED_ARRAYS).rows)


def trip_share_candidates(spark, data_dir):
    """Pairs of trips that could have shared a taxi, and the distance saved."""
    return services.trip_share_candidates(_chain(spark, data_dir, GPS_ARRAYS + MATCHED_ARRAYS).rows)


def area_fleet_balance_hourly(spark, data_dir):
    """Orders and vehicles that become free, per demand area and hour."""
    chain = _chain(spark, data_dir, POSITIONS)
    return services.area_fleet_balance_hourly(chain.rows, services.demand_areas(chain.od_grid_events))


def plan_fastest_routes(spark, data_dir):
    """Fastest way from the nearest taxi stand to every road; the leg times between roads are written as a table."""
    warehouse = _warehouse(spark, data_dir, PASSES)
    chain = TripRowChain(warehouse)
    legs = _saved(spark, data_dir, "road_leg_times", routes.road_leg_times(warehouse.matched_segments_clean))
    return routes.fastest_routes(legs, staged(routes.area_stands(chain.rows, services.demand_areas(chain.od_grid_events)), "stands"))


def trip_duration_forecast(spark, data_dir):
    """Durations of the last day's trips, predicted by a model of all earlier days that is saved for later trips."""
    usable = staged(forecast.usable_trips(_chain(spark, data_dir, PASSES).rows), "usable_trips")
    return forecast.forecast_last_day(usable, _output_root(spark, data_dir, "models") + "/trip_duration")


def pickup_demand_forecast(spark, data_dir):
    """Pickups of the last day per map cell and hour, predicted from all earlier days."""
    placed = _chain(spark, data_dir, POSITIONS).rows.select(
        "stat_date", services.cell_id("pickup_lon", "pickup_lat").alias("grid_id"), F.col("biz_start_hour").alias("biz_hour"))
    pickups = staged(placed.where("grid_id IS NOT NULL AND biz_hour IS NOT NULL"), "pickups")
    return forecast.forecast_last_day_pickups(pickups, _output_root(spark, data_dir, "models") + "/pickup_demand")


def stream_pickup_demand(spark, data_dir):
    """Pickup demand per map cell and hour, from the JSON Lines delivery read as a stream."""
    root = _output_root(spark, data_dir, "stream")
    # A stream reads a folder or a pattern, and the delivery may be a single file; the pattern in braces fits both.
    arriving = os.path.join(data_dir, f"{{{JSON_RECORDS}.parquet}}")
    pickup_demand.follow(spark.readStream.schema(pickup_demand.LINES).parquet(arriving), root)
    return pickup_demand.pickup_demand(spark, root)


# ---------------------------------------------------------------- marts


def _mart(name: str, arrays: Sequence[str] = PASSES):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return _chain(spark, data_dir, arrays).marts[name]

    run.__name__ = name
    run.__doc__ = f"The {name} mart, built from the raw trips through every layer."
    return run


def _report(name: str, arrays: Sequence[str] = PASSES):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return _chain(spark, data_dir, arrays).report_datasets[name]

    run.__name__ = name
    run.__doc__ = f"The {name} report dataset, built from the raw trips through every layer."
    return run


def daily_overview(spark, data_dir):
    """The daily overview mart, written as a table."""
    return _saved(spark, data_dir, "daily_overview", _chain(spark, data_dir, PASSES).marts["daily_overview"])


daily_growth_compare = _mart("daily_growth_compare")
hourly_trend = _mart("hourly_trend")
peak_window_top3_daily = _mart("peak_window_top3_daily")
time_period_summary_daily = _mart("time_period_summary_daily", WITHOUT_GEOMETRIES)
trip_structure_daily = _mart("trip_structure_daily", POSITIONS)
trip_efficiency_by_period_daily = _mart("trip_efficiency_by_period_daily", WITHOUT_GEOMETRIES)
trip_complexity_daily = _mart("trip_complexity_daily", WITHOUT_GEOMETRIES)
vehicle_profile_5d = _mart("vehicle_profile_5d")
vehicle_segment_summary_5d = _mart("vehicle_segment_summary_5d")
vehicle_daily_operating_style = _mart("vehicle_daily_operating_style")
vehicle_road_preference_topn = _mart("vehicle_road_preference_topn")
vehicle_route_stability_5d = _mart("vehicle_route_stability_5d")
road_hotspot_feature_daily = _mart("road_hotspot_feature_daily", WITHOUT_GEOMETRIES)
road_top20_daily = _mart("road_top20_daily", WITHOUT_GEOMETRIES)
road_watchlist_daily = _mart("road_watchlist_daily", WITHOUT_GEOMETRIES)
region_hotspot_role_daily = _mart("region_hotspot_role_daily", POSITIONS)
region_top20_daily = _mart("region_top20_daily", POSITIONS)
dispatch_focus_grid_daily = _mart("dispatch_focus_grid_daily", POSITIONS)
region_bias_daily = _mart("region_bias_daily", POSITIONS)
abnormal_vehicle_daily_detail = _mart("abnormal_vehicle_daily_detail")
abnormal_vehicle_daily_summary = _mart("abnormal_vehicle_daily_summary")
data_quality_daily = _mart("data_quality_daily")


def mart_checks(spark, data_dir):
    """Consistency of the written marts, from the report that their build saves."""
    build_mart_layer(spark, data_dir)
    return _report_of(spark, _output_root(spark, data_dir, "trips"), "mart_checks")


# ---------------------------------------------------------------- report datasets

hourly_trip_matrix = _report("hourly_trip_matrix")
distance_level_mix = _report("distance_level_mix", POSITIONS)
speed_level_mix = _report("speed_level_mix", POSITIONS)
distance_duration_matrix = _report("distance_duration_matrix", POSITIONS)
driver_level_counts = _report("driver_level_counts")
core_attendance_counts = _report("core_attendance_counts")
top_drivers = _report("top_drivers")
direction_bias_counts = _report("direction_bias_counts", WITHOUT_GEOMETRIES)
hotspot_map_points = _report("hotspot_map_points", POSITIONS)
top_pickup_dropoff_cells = _report("top_pickup_dropoff_cells", POSITIONS)
grid_role_counts = _report("grid_role_counts", POSITIONS)
report_series = _report("report_series")


def top_roads_by(spark, data_dir):
    """Daily top roads by pass count and by peak pass count, as one table told apart by metric."""
    d = _chain(spark, data_dir).report_datasets
    return d["top_roads_by_pass_cnt"].unionByName(d["top_roads_by_peak_pass_cnt"])


# ---------------------------------------------------------------- layer builds (write, then return counts)


def build_clean_layer(spark, data_dir):
    """Write the five clean tables and the cleaning report of the nested-record delivery."""
    return layers.build_clean_layer(spark, _raw(spark, data_dir), _output_root(spark, data_dir, "trips"))


def build_clean_layer_from_json(spark, data_dir):
    """Write the five clean tables and the cleaning report of the JSON Lines delivery.

    Parsed records are written first as a raw trip table (with the
    quarantined lines beside them); cleaning reads that table back.
    """
    root = _output_root(spark, data_dir, "json")
    parsed = spark.read.parquet(_write_json_delivery(spark, data_dir, root))
    raw = with_trip_identity(parsed.drop("trip_id", "line_id"))
    return layers.build_clean_layer(spark, raw, root)


def build_profile_layer(spark, data_dir):
    """Clean layer, then the seven profiles with row-count and invariant checks."""
    root = _output_root(spark, data_dir, "trips")
    clean = layers.build_clean_layer(spark, _raw(spark, data_dir), root)
    return layers.build_profile_layer(spark, root, _expectations(spark, data_dir), clean=clean)


def build_mart_layer(spark, data_dir):
    """Clean and profile layers, then the 23 marts in stored order with mart checks."""
    root = _output_root(spark, data_dir, "trips")
    clean = layers.build_clean_layer(spark, _raw(spark, data_dir), root)
    layers.build_profile_layer(spark, root, _expectations(spark, data_dir), clean=clean)
    return layers.build_mart_layer(spark, root)


def build_report_datasets(spark, data_dir):
    """Every layer up to the marts, then the chart datasets, each written as a table."""
    root = _output_root(spark, data_dir, "trips")
    clean = layers.build_clean_layer(spark, _raw(spark, data_dir), root)
    layers.build_profile_layer(spark, root, _expectations(spark, data_dir), clean=clean)
    layers.build_mart_layer(spark, root)
    return layers.build_report_datasets(spark, root)


def export_mart_previews(spark, data_dir):
    """Every layer up to the marts, then a 20-row CSV preview of each mart."""
    root = _output_root(spark, data_dir, "trips")
    clean = layers.build_clean_layer(spark, _raw(spark, data_dir), root)
    layers.build_profile_layer(spark, root, _expectations(spark, data_dir), clean=clean)
    layers.build_mart_layer(spark, root)
    return layers.export_mart_previews(spark, root)


def rebuild_warehouse(spark, data_dir):
    """Clean, profile, mart and report layers end to end; safe to start again after a stop."""
    root = _output_root(spark, data_dir, "trips")
    return layers.rebuild_warehouse(spark, _raw(spark, data_dir), root, _expectations(spark, data_dir))


def build_service_layer(spark, data_dir):
    """Write the seven tables behind the dashboard's services."""
    return layers.build_service_layer(spark, _raw(spark, data_dir), _output_root(spark, data_dir, "services"))


def load_late_delivery(spark, data_dir):
    """Build a warehouse of the nested-record delivery, then add the JSON Lines delivery to it."""
    root, expected = _output_root(spark, data_dir, "late"), _expectations(spark, data_dir)
    clean = layers.build_clean_layer(spark, _raw(spark, data_dir), root)
    layers.build_profile_layer(spark, root, expected, clean=clean)
    layers.build_mart_layer(spark, root)
    parsed = spark.read.parquet(_write_json_delivery(spark, data_dir, root))
    return late.load_delivery(spark, with_trip_identity(parsed.drop("trip_id", "line_id")), root, expected)

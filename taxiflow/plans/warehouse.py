"""The warehouse as one lazily built chain of DataFrames.

`TripWarehouse` wires the operators together: raw records -> clean tables ->
trip features -> profiles -> marts -> report datasets.  Every attribute is a
lazy DataFrame built on first use and shared by everything downstream, so one
Spark action plans only the part of the chain it needs, and Catalyst prunes
columns and pushes filters through the whole of it.

Nothing here collects data or caches it: callers decide what to write
(`taxiflow.plans.layers`) or persist.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame

from taxiflow.config import DEFAULT_CONFIG, WarehouseConfig
from taxiflow.operators import clean, lookups, marts, profiles, quality, reports, trips


class TripWarehouse:
    """All layers over one set of raw trip records (one row per distinct trip).

    `raw` must carry `trip_id` and the raw trip columns, as returned by
    `taxiflow.sources.read_raw_trips` or `ingest_json_trip_records`.
    """

    def __init__(self, raw: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG):
        self.raw = raw
        self.cfg = cfg

    # ------------------------------------------------------------ clean layer

    @cached_property
    def normalized(self) -> DataFrame:
        return clean.normalize_raw(self.raw)

    @cached_property
    def validity(self) -> DataFrame:
        return clean.validate_trips(self.normalized)

    @cached_property
    def trips_clean(self) -> DataFrame:
        return clean.trips_clean(self.normalized)

    @cached_property
    def gps_points_clean(self) -> DataFrame:
        return clean.gps_points_clean(self.normalized)

    @cached_property
    def matched_segments_clean(self) -> DataFrame:
        return clean.matched_segments_clean(self.normalized)

    @cached_property
    def route_edges_clean(self) -> DataFrame:
        return clean.route_edges_clean(self.normalized)

    @cached_property
    def route_geometries_clean(self) -> DataFrame:
        return clean.route_geometries_clean(self.normalized)

    @cached_property
    def aligned_geometry(self) -> DataFrame:
        return clean.align_route_geometry(self.normalized)

    def clean_tables(self) -> Mapping[str, DataFrame]:
        return _Attributes(self, clean.CLEAN_TABLES)

    @cached_property
    def cleaning_report(self) -> DataFrame:
        return clean.cleaning_report(self.normalized)

    @cached_property
    def invalid_reason_distribution(self) -> DataFrame:
        return clean.invalid_reason_distribution(self.trips_clean)

    @cached_property
    def trip_size_distribution(self) -> DataFrame:
        return clean.trip_size_distribution(self.trips_clean)


class ProfileChain:
    """Trip features, profiles, marts and report datasets over the five clean tables.

    The clean tables may be the lazy ones of a `TripWarehouse` or tables read
    back from a written clean layer; the chain is the same.
    """

    def __init__(
        self,
        trips_clean: DataFrame,
        gps_points_clean: DataFrame,
        matched_segments_clean: DataFrame,
        route_edges_clean: DataFrame,
        cfg: WarehouseConfig = DEFAULT_CONFIG,
    ):
        self.trips_clean = trips_clean
        self.gps_points_clean = gps_points_clean
        self.matched_segments_clean = matched_segments_clean
        self.route_edges_clean = route_edges_clean
        self.cfg = cfg

    @classmethod
    def over(cls, wh: TripWarehouse) -> "ProfileChain":
        return cls(wh.trips_clean, wh.gps_points_clean, wh.matched_segments_clean, wh.route_edges_clean, wh.cfg)

    # ------------------------------------------------------------ trip features

    @cached_property
    def trip_business_time(self) -> DataFrame:
        return trips.trip_business_time(self.trips_clean, self.cfg)

    @cached_property
    def point_measures(self) -> DataFrame:
        return trips.point_measures(self.gps_points_clean, self.cfg)

    @cached_property
    def trip_distance(self) -> DataFrame:
        return self.point_measures.select("trip_id", "trip_distance_km")

    @cached_property
    def trip_endpoints(self) -> DataFrame:
        return self.point_measures.select("trip_id", "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat")

    @cached_property
    def trip_unique_roads(self) -> DataFrame:
        return trips.trip_unique_roads(self.matched_segments_clean)

    @cached_property
    def trip_heading_counts(self) -> DataFrame:
        return trips.trip_heading_counts(self.route_edges_clean)

    @cached_property
    def road_passes(self) -> DataFrame:
        return trips.road_passes(self.matched_segments_clean, self.trip_business_time)

    @cached_property
    def directed_edges(self) -> DataFrame:
        return trips.directed_edges(self.route_edges_clean, self.trip_business_time)

    @cached_property
    def trip_profile(self) -> DataFrame:
        return trips.trip_profile_from_parts(
            self.trips_clean, self.point_measures, self.trip_unique_roads, self.trip_heading_counts, self.cfg
        )

    # ------------------------------------------------------------ profiles

    @cached_property
    def road_coverage(self) -> DataFrame:
        return profiles.road_coverage(self.road_passes)

    @cached_property
    def dominant_period(self) -> DataFrame:
        return profiles.dominant_period(self.trip_profile)

    @cached_property
    def vehicle_day_profile(self) -> DataFrame:
        return profiles.vehicle_day_profile(self.trip_profile, self.road_passes, self.cfg)

    @cached_property
    def vehicle_5d_profile(self) -> DataFrame:
        return profiles.vehicle_5d_profile(self.trip_profile, self.road_passes, self.cfg)

    @cached_property
    def vehicle_road_preference(self) -> DataFrame:
        return profiles.vehicle_road_preference(self.road_passes, self.cfg)

    @cached_property
    def road_day_traffic(self) -> DataFrame:
        return profiles.road_day_traffic(self.road_passes)

    @cached_property
    def road_day_direction(self) -> DataFrame:
        return profiles.road_day_direction(self.directed_edges)

    @cached_property
    def road_day_profile(self) -> DataFrame:
        return profiles.road_day_profile(self.road_day_traffic, self.road_day_direction, self.cfg)

    @cached_property
    def time_slot_profile(self) -> DataFrame:
        return profiles.time_slot_profile(self.trip_profile, self.road_passes, self.cfg)

    @cached_property
    def od_grid_events(self) -> DataFrame:
        return profiles.od_grid_events(self.trip_endpoints, self.trip_business_time, self.cfg)

    @cached_property
    def region_grid_profile(self) -> DataFrame:
        return profiles.region_grid_profile(self.od_grid_events, self.cfg)

    def profile_tables(self) -> Mapping[str, DataFrame]:
        """The seven profiles by name, each planned only when asked for."""
        return _Attributes(self, profiles.PROFILE_TABLES)

    @cached_property
    def profile_checks(self) -> DataFrame:
        return quality.profile_checks(
            self.trip_profile, self.trips_clean, self.vehicle_day_profile, self.vehicle_5d_profile,
            self.road_day_profile, self.region_grid_profile, self.cfg,
        )

    # ------------------------------------------------------------ lookups over profiles and clean tables

    def daily_moving_speed(self) -> DataFrame:
        return lookups.daily_moving_speed(self.vehicle_day_profile)

    def wide_coverage_vehicles(self, min_roads: int, min_trips: int) -> DataFrame:
        return lookups.wide_coverage_vehicles(self.vehicle_day_profile, min_roads, min_trips)

    def sustained_core_vehicles(self) -> DataFrame:
        return lookups.sustained_core_vehicles(self.vehicle_5d_profile)

    def trips_by_gps_date(self) -> DataFrame:
        return lookups.trips_by_gps_date(self.trips_clean)

    def vehicle_road_counts(self) -> DataFrame:
        return lookups.vehicle_road_counts(self.matched_segments_clean)

    def late_start_trips_daily(self) -> DataFrame:
        return lookups.late_start_trips_daily(self.trip_profile, self.cfg.gps_offset_hours)

    # ------------------------------------------------------------ marts and reports

    @cached_property
    def marts(self) -> dict[str, DataFrame]:
        return marts_of(self.profile_tables(), self.cfg)

    @cached_property
    def report_datasets(self) -> dict[str, DataFrame]:
        return reports.build_report_datasets(self.marts, self.cfg)


class TripRowChain(ProfileChain):
    """The same chain over normalized records, whose rows hold whole trips.

    Trip features are array expressions on the record's row and passes are
    exploded from it, so nothing is joined back to its trip.  The records may
    lack arrays; whatever needs those is then missing.
    """

    def __init__(self, wh: TripWarehouse):
        self.wh = wh
        self.cfg = wh.cfg

    trips_clean = property(lambda self: self.wh.trips_clean)
    gps_points_clean = property(lambda self: self.wh.gps_points_clean)
    matched_segments_clean = property(lambda self: self.wh.matched_segments_clean)
    route_edges_clean = property(lambda self: self.wh.route_edges_clean)

    @cached_property
    def rows(self) -> DataFrame:
        return trips.trip_rows(self.wh.normalized, self.cfg)

    @cached_property
    def trip_business_time(self) -> DataFrame:
        return trips.trip_business_time(self.wh.normalized, self.cfg)

    @cached_property
    def point_measures(self) -> DataFrame:
        return self.rows.where("point_count > 0").select(
            "trip_id", "trip_distance_km", "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"
        )

    @cached_property
    def trip_unique_roads(self) -> DataFrame:
        return self.rows.where("unique_road_cnt > 0").select("trip_id", "unique_road_cnt")

    @cached_property
    def trip_heading_counts(self) -> DataFrame:
        valid = "exists(edges, e -> e.route IS NOT NULL AND e.route_heading IS NOT NULL)"
        return self.rows.where(valid).select("trip_id", "forward_edge_cnt", "backward_edge_cnt")

    @cached_property
    def road_passes(self) -> DataFrame:
        return trips.road_passes_of_rows(self.rows)

    @cached_property
    def directed_edges(self) -> DataFrame:
        return trips.directed_edges_of_rows(self.rows)

    @cached_property
    def trip_profile(self) -> DataFrame:
        return trips.trip_profile_of_rows(self.rows, self.cfg)

    @cached_property
    def od_grid_events(self) -> DataFrame:
        return profiles.grid_events(self.rows, self.cfg)


def marts_of(profile_tables: Mapping[str, DataFrame], cfg: WarehouseConfig = DEFAULT_CONFIG) -> marts.MartSet:
    """The 23 marts from the seven profile tables (lazy or read back), each built on access."""
    return marts.MartSet(profile_tables, cfg)


class _Attributes(Mapping):
    """Read-only mapping of names to attributes of an object, resolved on access."""

    def __init__(self, owner, names):
        self._owner = owner
        self._names = tuple(names)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return getattr(self._owner, name)

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

"""One frozen set of settings shared by every layer of the warehouse."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class WarehouseConfig:
    """Time zone, offsets, cell size and every threshold the layers use.

    Defaults are the values the warehouse was calibrated on; tests pass
    smaller cuts so that every label occurs on small inputs.
    """

    # Business time zone: hours and periods are wall-clock hours in this zone.
    time_zone: str = "Asia/Shanghai"
    # GPS clocks record local wall time, so GPS epochs run this many hours
    # ahead of the matched (true UTC) epochs.
    gps_offset_hours: int = 8
    # Map cells are squares of this many degrees.
    grid_cell_deg: float = 0.01

    # Distance steps between adjacent GPS points.
    earth_radius_km: float = 6371.0
    max_step_gap_s: float = 180.0
    max_step_speed_kmh: float = 100.0

    # Trip levels: x < a, < b, < c, else last label.
    distance_cuts: tuple = (2.89, 5.74, 11.46)
    duration_cuts: tuple = (9.15, 16.22, 31.30)
    speed_cuts: tuple = (16.04, 20.41, 25.35)

    # Vehicle-day profile.
    day_trip_cuts: tuple = (14, 20, 28)
    night_activity_ratio: float = 0.22
    peak_activity_ratio: float = 0.39

    # Vehicle profile over the whole input.
    period_days: int = 5
    driver_trip_cuts: tuple = (65, 84, 116)
    core_driver_trips: int = 116

    # Vehicle road preference.
    road_top_k: int = 10
    core_route_ranks: int = 3

    # Road-day profile.
    road_pass_cuts: tuple = (13, 91, 454)
    mainly_forward_ratio: float = 0.80
    mainly_backward_ratio: float = 0.20

    # Time-slot profile.
    slot_trip_cuts: tuple = (5936, 9612, 15022)

    # Region grid profile.
    grid_event_cuts: tuple = (26, 171, 1127)
    pickup_dominant_ratio: float = 0.60
    dropoff_dominant_ratio: float = 0.40

    # Marts.
    peak_top_k: int = 3
    road_top_k_daily: int = 20
    region_top_k_daily: int = 20
    complexity_quantile: float = 0.75
    intensive_active_hours: int = 8
    route_stability_cuts: tuple = (0.60, 0.40, 0.25)
    watch_weights: tuple = (0.50, 0.30, 0.20)
    watch_level_cuts: tuple = (0.75, 0.55, 0.35)
    dispatch_weights: tuple = (0.40, 0.35, 0.15, 0.10)
    dispatch_level_cuts: tuple = (0.75, 0.55, 0.35)
    low_match_ratio: float = 0.5
    high_speed_kmh: float = 40.0

    # Report datasets.
    report_top_k: int = 20
    report_cell_top_k: int = 10
    marker_max_weight: float = 600.0
    marker_min_weight: float = 50.0
    preview_rows: int = 20


DEFAULT_CONFIG = WarehouseConfig()

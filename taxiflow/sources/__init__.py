"""Readers of the raw deliveries and readers / writers of warehouse tables."""

from taxiflow.sources.raw import cap_trips_per_file, read_raw_trips, read_trip_table, with_trip_identity
from taxiflow.sources.layers import (
    export_preview,
    export_report,
    read_layer,
    write_table,
)

__all__ = [
    "cap_trips_per_file",
    "read_raw_trips",
    "read_trip_table",
    "with_trip_identity",
    "export_preview",
    "export_report",
    "read_layer",
    "write_table",
]

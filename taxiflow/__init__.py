"""Taxi trajectory warehouse on Spark.

Turns daily deliveries of map-matched taxi trips (nested arrays per trip) into
clean flat tables, per-trip / per-vehicle / per-road / per-slot / per-cell
profiles, report marts and chart datasets. Every step is a DataFrame -> DataFrame
function built from Spark's own expressions, so Catalyst plans the whole chain.
"""

from taxiflow.config import WarehouseConfig, DEFAULT_CONFIG

__all__ = ["WarehouseConfig", "DEFAULT_CONFIG"]

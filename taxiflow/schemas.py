"""Declared schemas of the raw trip delivery."""

from pyspark.sql import types as T

DOUBLES = T.ArrayType(T.DoubleType())
LONGS = T.ArrayType(T.LongType())
STRINGS = T.ArrayType(T.StringType())

# One delivered trip record: three families of parallel arrays whose lengths
# may disagree -- GPS (lon, lat, tms), matched (roads, time, frac) and route
# (route, route_heading, route_geom).
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("trip_index", T.LongType()),
        T.StructField("devid", T.LongType()),
        T.StructField("lon", DOUBLES),
        T.StructField("lat", DOUBLES),
        T.StructField("tms", DOUBLES),
        T.StructField("roads", LONGS),
        T.StructField("time", LONGS),
        T.StructField("frac", DOUBLES),
        T.StructField("route", LONGS),
        T.StructField("route_heading", STRINGS),
        T.StructField("route_geom", STRINGS),
    ]
)

FLOAT_ARRAYS = ("lon", "lat", "tms", "frac")
INT_ARRAYS = ("roads", "time", "route")
TEXT_ARRAYS = ("route_heading", "route_geom")

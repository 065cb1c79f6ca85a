-- The twenty smallest record numbers of each daily file, repeats counted once.
SELECT source_file, trip_index, devid, lon, lat, tms, roads, "time", frac, route, route_heading, route_geom
FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY trip_index) AS rn
      FROM (SELECT *, row_number() OVER (PARTITION BY source_file, trip_index) AS _copy FROM taxi_trips) WHERE _copy = 1)
WHERE rn <= 20

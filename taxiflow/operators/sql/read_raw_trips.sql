-- Distinct raw trip records with their identifier and business date (file name trips_YYMMDD, 20YY).
SELECT source_file, trip_index,
       source_file || ':' || CAST(trip_index AS VARCHAR) AS trip_id,
       make_date(2000 + CAST(substr(regexp_extract(source_file, 'trips_([0-9]{6})\.', 1), 1, 2) AS INTEGER),
                 CAST(substr(regexp_extract(source_file, 'trips_([0-9]{6})\.', 1), 3, 2) AS INTEGER),
                 CAST(substr(regexp_extract(source_file, 'trips_([0-9]{6})\.', 1), 5, 2) AS INTEGER)) AS stat_date,
       devid, lon, lat, tms, roads, "time", frac, route, route_heading, route_geom
FROM (SELECT *, row_number() OVER (PARTITION BY source_file, trip_index) AS _copy FROM taxi_trips)
WHERE _copy = 1

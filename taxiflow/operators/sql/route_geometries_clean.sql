-- One row per WKT string.
SELECT source_file, trip_id, devid, CAST(i AS INTEGER) AS route_geom_index, route_geom[i + 1] AS route_geom_wkt,
       true AS route_geom_is_valid, CAST(NULL AS VARCHAR) AS route_geom_invalid_reason
FROM _trip_checks, unnest(range(0, len(route_geom))) AS p(i)

-- One row per route edge with heading and reasons.
SELECT source_file, trip_id, devid, CAST(i AS INTEGER) AS route_index,
       road AS route_road_id, heading AS route_heading,
       len(reasons) = 0 AS route_edge_is_valid,
       CASE WHEN len(reasons) > 0 THEN array_to_string(reasons, ';') END AS route_edge_invalid_reason
FROM (
  SELECT *, list_filter([
           CASE WHEN len(route) <> len(route_heading) THEN 'route_heading_length_mismatch' END,
           CASE WHEN i >= len(route_heading) THEN 'missing_route_heading' END,
           CASE WHEN road IS NULL THEN 'missing_route_road_id' END], lambda r: r IS NOT NULL) AS reasons
  FROM (
    SELECT source_file, trip_id, devid, route, route_heading, i,
           CASE WHEN i < len(route) THEN route[i + 1] END AS road,
           CASE WHEN i < len(route_heading) THEN route_heading[i + 1] END AS heading
    FROM _trip_checks, unnest(range(0, n_edges)) AS p(i)
  )
)

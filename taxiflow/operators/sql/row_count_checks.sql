-- Expected against actual rows of the clean tables and profiles.
SELECT e.table_name, e.expected_rows, a.actual_rows, a.actual_rows - e.expected_rows AS diff
FROM row_expectations e
LEFT JOIN (
  SELECT 'trips_clean' AS table_name, count(*) AS actual_rows FROM trips_clean
  UNION ALL SELECT 'gps_points_clean', count(*) FROM gps_points_clean
  UNION ALL SELECT 'matched_segments_clean', count(*) FROM matched_segments_clean
  UNION ALL SELECT 'route_edges_clean', count(*) FROM route_edges_clean
  UNION ALL SELECT 'route_geometries_clean', count(*) FROM route_geometries_clean
  UNION ALL SELECT 'trip_profile', count(*) FROM trip_profile
  UNION ALL SELECT 'vehicle_day_profile', count(*) FROM vehicle_day_profile
  UNION ALL SELECT 'vehicle_5d_profile', count(*) FROM vehicle_5d_profile
  UNION ALL SELECT 'vehicle_road_preference', count(*) FROM vehicle_road_preference
  UNION ALL SELECT 'road_day_profile', count(*) FROM road_day_profile
  UNION ALL SELECT 'time_slot_profile', count(*) FROM time_slot_profile
  UNION ALL SELECT 'region_grid_profile', count(*) FROM region_grid_profile
) a ON a.table_name = e.table_name

-- Nine invariant violation counts over the profiles.
SELECT 'trip_stat_date_mismatch_cnt' AS check_name,
       count(*) FILTER (WHERE p.stat_date IS DISTINCT FROM r.stat_date) AS violation_cnt
FROM trip_profile p JOIN read_raw_trips r ON r.trip_id = p.trip_id
UNION ALL
SELECT 'matched_time_priority_mismatch_cnt',
       count(*) FILTER (WHERE p.has_matched_segments AND p.biz_start_time IS DISTINCT FROM t.matched_start_time_utc)
FROM trip_profile p JOIN trips_clean t ON t.trip_id = p.trip_id
UNION ALL
SELECT 'gps_fallback_mismatch_cnt',
       count(*) FILTER (WHERE NOT p.has_matched_segments
                          AND p.biz_start_time IS DISTINCT FROM t.gps_start_time_utc - INTERVAL 8 HOUR)
FROM trip_profile p JOIN trips_clean t ON t.trip_id = p.trip_id
UNION ALL SELECT 'negative_trip_distance_cnt', count(*) FILTER (WHERE trip_distance_km < 0) FROM trip_profile
UNION ALL SELECT 'negative_avg_speed_cnt', count(*) FILTER (WHERE avg_speed_kmh < 0) FROM trip_profile
UNION ALL SELECT 'blank_trip_frequency_level_cnt', count(*) FILTER (WHERE coalesce(trip_frequency_level, '') = '') FROM vehicle_day_profile
UNION ALL SELECT 'blank_driver_activity_level_cnt', count(*) FILTER (WHERE coalesce(driver_activity_level, '') = '') FROM vehicle_5d_profile
UNION ALL SELECT 'blank_road_activity_level_cnt', count(*) FILTER (WHERE coalesce(road_activity_level, '') = '') FROM road_day_profile
UNION ALL SELECT 'blank_grid_activity_level_cnt', count(*) FILTER (WHERE coalesce(grid_activity_level, '') = '') FROM region_grid_profile

-- Wide per-trip profile.
SELECT *,
       CASE WHEN trip_distance_km < 2.89 THEN 'short' WHEN trip_distance_km < 5.74 THEN 'medium'
            WHEN trip_distance_km < 11.46 THEN 'long' ELSE 'extra_long' END AS trip_distance_level,
       CASE WHEN trip_duration_min < 9.15 THEN 'short' WHEN trip_duration_min < 16.22 THEN 'medium'
            WHEN trip_duration_min < 31.30 THEN 'long' ELSE 'extra_long' END AS trip_duration_level,
       CASE WHEN avg_speed_kmh IS NULL THEN NULL WHEN avg_speed_kmh < 16.04 THEN 'slow'
            WHEN avg_speed_kmh < 20.41 THEN 'normal' WHEN avg_speed_kmh < 25.35 THEN 'fast' ELSE 'very_fast' END
         AS trip_speed_level
FROM (
  SELECT b.trip_id, b.devid, b.source_file, b.stat_date, b.biz_start_time, b.biz_end_time, b.biz_start_hour,
         b.biz_end_hour, b.time_period_type, t.point_count, t.matched_segment_count, t.route_edge_count,
         t.has_matched_segments, b.trip_duration_min,
         coalesce(d.trip_distance_km, 0.0) AS trip_distance_km,
         CASE WHEN b.trip_duration_min > 0 THEN coalesce(d.trip_distance_km, 0.0) / (b.trip_duration_min / 60.0) END
           AS avg_speed_kmh,
         coalesce(u.unique_road_cnt, 0) AS unique_road_cnt,
         CASE WHEN t.matched_segment_count = 0 THEN 0.0
              ELSE 1.0 - coalesce(u.unique_road_cnt, 0) / t.matched_segment_count END AS road_repeat_ratio,
         coalesce(h.forward_edge_cnt, 0) AS forward_edge_cnt, coalesce(h.backward_edge_cnt, 0) AS backward_edge_cnt,
         CASE WHEN coalesce(h.forward_edge_cnt, 0) + coalesce(h.backward_edge_cnt, 0) > 0
              THEN h.forward_edge_cnt / (h.forward_edge_cnt + h.backward_edge_cnt) END AS forward_edge_ratio,
         b.night_trip_flag, b.morning_peak_trip_flag, b.evening_peak_trip_flag, b.peak_trip_flag
  FROM trip_business_time b
  JOIN trips_clean t ON t.trip_id = b.trip_id
  LEFT JOIN trip_distance d ON d.trip_id = b.trip_id
  LEFT JOIN trip_unique_roads u ON u.trip_id = b.trip_id
  LEFT JOIN trip_heading_counts h ON h.trip_id = b.trip_id
)

-- Distinct roads among each trip's valid matched segments.
SELECT trip_id, count(DISTINCT road_id) AS unique_road_cnt
FROM matched_segments_clean WHERE segment_is_valid AND road_id IS NOT NULL GROUP BY trip_id

-- Seventeen cleaning counters per daily file and in total (source_file NULL), in long form.
WITH per_file AS (
  SELECT source_file, 'total_trips' AS counter, count(*) AS value FROM trips_clean GROUP BY source_file
  UNION ALL SELECT source_file, 'valid_trips', count(*) FILTER (WHERE is_valid_trip) FROM trips_clean GROUP BY source_file
  UNION ALL SELECT source_file, 'invalid_trips', count(*) FILTER (WHERE NOT is_valid_trip) FROM trips_clean GROUP BY source_file
  UNION ALL SELECT source_file, 'empty_matched_trips', count(*) FILTER (WHERE matched_segment_count = 0) FROM trips_clean GROUP BY source_file
  UNION ALL SELECT source_file, 'total_points', count(*) FROM gps_points_clean GROUP BY source_file
  UNION ALL SELECT source_file, 'total_segments', count(*) FROM matched_segments_clean GROUP BY source_file
  UNION ALL SELECT source_file, 'total_route_edges', count(*) FROM route_edges_clean GROUP BY source_file
  UNION ALL SELECT source_file, 'total_route_geometries', count(*) FROM route_geometries_clean GROUP BY source_file
  UNION ALL SELECT source_file, 'frac_missing', count(*) FILTER (WHERE frac_clipped IS NULL) FROM matched_segments_clean GROUP BY source_file
  UNION ALL SELECT source_file, 'frac_out_of_range', count(*) FILTER (WHERE frac_clipped IS NOT NULL AND (frac < 0 OR frac > 1))
            FROM matched_segments_clean GROUP BY source_file
  UNION ALL
  SELECT t.source_file, r.reason, count(*) FILTER (WHERE list_contains(string_split(coalesce(t.invalid_reason, ''), ';'), r.reason))
  FROM trips_clean t,
       (VALUES ('point_length_mismatch'), ('matched_length_mismatch'), ('coord_out_of_range'), ('non_finite_coord'),
               ('non_finite_time'), ('non_monotonic_time')) r(reason)
  GROUP BY t.source_file, r.reason
  UNION ALL
  SELECT t.source_file, 'route_geom_length_mismatch', count(DISTINCT a.trip_id)
  FROM trips_clean t LEFT JOIN align_route_geometry a ON a.trip_id = t.trip_id AND a.geom_mismatch
  GROUP BY t.source_file
),
files AS (SELECT DISTINCT source_file FROM trips_clean),
counters AS (SELECT DISTINCT counter FROM per_file),
filled AS (
  SELECT f.source_file, c.counter, coalesce(p.value, 0) AS value
  FROM files f CROSS JOIN counters c
  LEFT JOIN per_file p ON p.source_file = f.source_file AND p.counter = c.counter
)
SELECT source_file, counter, CAST(value AS BIGINT) AS value FROM filled
UNION ALL
SELECT CAST(NULL AS VARCHAR), counter, CAST(sum(value) AS BIGINT) FROM filled GROUP BY counter

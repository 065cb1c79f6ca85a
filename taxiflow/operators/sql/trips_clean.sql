-- One clean row per trip.
SELECT source_file, trip_id, devid,
       CAST(n_points AS INTEGER) AS point_count, CAST(n_matched AS INTEGER) AS matched_segment_count,
       CAST(n_edges AS INTEGER) AS route_edge_count,
       gps_start_ts, gps_end_ts, gps_start_time_utc, gps_end_time_utc,
       matched_start_ts, matched_end_ts, matched_start_time_utc, matched_end_time_utc,
       n_matched > 0 AS has_matched_segments,
       len(trip_reasons) = 0 AS is_valid_trip,
       CASE WHEN len(trip_reasons) > 0 THEN array_to_string(trip_reasons, ';') END AS invalid_reason,
       list_min(list_filter(lon, lambda x: NOT isnan(x))) AS lon_min,
       list_max(list_filter(lon, lambda x: NOT isnan(x))) AS lon_max,
       list_min(list_filter(lat, lambda x: NOT isnan(x))) AS lat_min,
       list_max(list_filter(lat, lambda x: NOT isnan(x))) AS lat_max
FROM _trip_checks

-- Per trip: family lengths, the six trip checks in reason order, and the geometry alignment rule.
SELECT *,
       list_filter([
         CASE WHEN len(lat) < n_points OR len(tms) < n_points THEN 'point_length_mismatch' END,
         CASE WHEN len("time") < n_matched OR len(frac) < n_matched THEN 'matched_length_mismatch' END,
         CASE WHEN coalesce(list_bool_or(list_transform(lon, lambda x: NOT isfinite(x))), false)
                OR coalesce(list_bool_or(list_transform(lat, lambda x: NOT isfinite(x))), false)
              THEN 'non_finite_coord' END,
         CASE WHEN coalesce(list_bool_or(list_transform(tms, lambda x: NOT isfinite(x))), false)
                OR coalesce(list_bool_or(list_transform("time", lambda x: x IS NULL)), false)
              THEN 'non_finite_time' END,
         CASE WHEN len(lon) > 0 AND (
                   coalesce(list_bool_or(list_transform(lon, lambda x: NOT isnan(x) AND (x < -180 OR x > 180))), false)
                OR coalesce(list_bool_or(list_transform(lat, lambda x: NOT isnan(x) AND (x < -90 OR x > 90))), false))
              THEN 'coord_out_of_range' END,
         CASE WHEN coalesce(list_bool_or(list_transform(range(1, len(tms)),
                     lambda i: isnan(tms[i]) OR isnan(tms[i + 1]) OR tms[i + 1] < tms[i])), false)
                OR coalesce(list_bool_or(list_transform(range(1, len("time")),
                     lambda i: "time"[i] IS NULL OR "time"[i + 1] IS NULL OR "time"[i + 1] < "time"[i])), false)
              THEN 'non_monotonic_time' END
       ], lambda r: r IS NOT NULL) AS trip_reasons,
       n_matched > 0 AND len(route_geom) <> 0 AND len(route_geom) <> n_matched AND len(route_geom) <> n_matched - 1
         AS geom_mismatch,
       CASE WHEN len(route_geom) = n_matched THEN 0 WHEN len(route_geom) = n_matched - 1 THEN 1 END AS geom_offset
FROM (
  SELECT *, greatest(len(lon), len(lat), len(tms)) AS n_points,
         greatest(len(roads), len("time"), len(frac)) AS n_matched,
         greatest(len(route), len(route_heading)) AS n_edges
  FROM normalize_raw
)

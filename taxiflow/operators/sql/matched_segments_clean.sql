-- One row per matched segment.
SELECT source_file, trip_id, devid, CAST(i AS INTEGER) AS segment_index,
       CASE WHEN i < len(roads) THEN roads[i + 1] END AS road_id,
       CASE WHEN i < len("time") THEN "time"[i + 1] END AS match_ts,
       make_timestamp(CASE WHEN i < len("time") THEN "time"[i + 1] END * 1000000) AS match_time_utc,
       CASE WHEN i < len(frac) AND NOT isnan(frac[i + 1]) THEN frac[i + 1] END AS frac,
       CASE WHEN i < len(frac) AND isfinite(frac[i + 1]) THEN least(greatest(frac[i + 1], 0.0), 1.0) END AS frac_clipped,
       false AS is_frac_imputed,
       CASE WHEN geom_offset IS NOT NULL AND i - geom_offset >= 0
            THEN nullif(route_geom[i - geom_offset + 1], '') END AS route_geom_wkt,
       len(reasons) = 0 AS segment_is_valid,
       CASE WHEN len(reasons) > 0 THEN array_to_string(reasons, ';') END AS segment_invalid_reason
FROM (
  SELECT *, list_filter(_r, lambda x, i: x IS NOT NULL AND list_position(_r, x) = i) AS reasons
  FROM (
  SELECT *, (list_concat(trip_reasons, list_filter([
           CASE WHEN geom_mismatch THEN 'route_geom_length_mismatch' END,
           CASE WHEN i >= len(roads) OR i >= len("time") OR i >= len(frac) THEN 'matched_length_mismatch' END],
           lambda r: r IS NOT NULL))) AS _r
  FROM _trip_checks, unnest(range(0, n_matched)) AS p(i)
)
)

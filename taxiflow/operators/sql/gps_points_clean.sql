-- One row per GPS position with point-level reasons.
SELECT source_file, trip_id, devid, CAST(i AS INTEGER) AS point_index,
       CASE WHEN lon_ok THEN lon_v END AS lon, CASE WHEN lat_ok THEN lat_v END AS lat,
       CASE WHEN tms_ok THEN CAST(round_even(tms_v, 0) AS BIGINT) END AS tms,
       CASE WHEN tms_ok THEN make_timestamp(CAST(round_even(tms_v, 0) AS BIGINT) * 1000000) END AS gps_time_utc,
       len(reasons) = 0 AS point_is_valid,
       CASE WHEN len(reasons) > 0 THEN array_to_string(reasons, ';') END AS point_invalid_reason
FROM (
  SELECT *, list_filter(_r, lambda x, i: x IS NOT NULL AND list_position(_r, x) = i) AS reasons
  FROM (
  SELECT *, ([
           CASE WHEN lon_abs OR lat_abs THEN 'point_length_mismatch' END,
           CASE WHEN NOT lon_ok OR NOT lat_ok THEN 'non_finite_coord' END,
           CASE WHEN (lon_ok AND (lon_v < -180 OR lon_v > 180)) OR (lat_ok AND (lat_v < -90 OR lat_v > 90))
                THEN 'coord_out_of_range' END,
           CASE WHEN NOT tms_ok THEN 'non_finite_time' END,
           CASE WHEN tms_abs AND NOT (lon_abs OR lat_abs) THEN 'point_length_mismatch' END]) AS _r
  FROM (
    SELECT *, NOT lon_abs AND isfinite(lon_v) AS lon_ok, NOT lat_abs AND isfinite(lat_v) AS lat_ok,
           NOT tms_abs AND isfinite(tms_v) AS tms_ok
    FROM (
      SELECT source_file, trip_id, devid, i,
             i >= len(lon) AS lon_abs, i >= len(lat) AS lat_abs, i >= len(tms) AS tms_abs,
             lon[i + 1] AS lon_v, lat[i + 1] AS lat_v, tms[i + 1] AS tms_v
      FROM _trip_checks, unnest(range(0, n_points)) AS p(i)
    )
  )
)
)

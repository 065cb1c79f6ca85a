-- Raw arrays coerced to clean types, with first / last GPS and matched epochs and their UTC timestamps.
SELECT trip_id, source_file, devid, lon, lat, tms, roads, "time", frac, route, route_heading, route_geom,
       gps_start_ts, gps_end_ts,
       make_timestamp(gps_start_ts * 1000000) AS gps_start_time_utc,
       make_timestamp(gps_end_ts * 1000000) AS gps_end_time_utc,
       matched_start_ts, matched_end_ts,
       make_timestamp(matched_start_ts * 1000000) AS matched_start_time_utc,
       make_timestamp(matched_end_ts * 1000000) AS matched_end_time_utc
FROM (
  SELECT *,
         CASE WHEN len(tms) > 0 AND isfinite(tms[1]) THEN CAST(round_even(tms[1], 0) AS BIGINT) END AS gps_start_ts,
         CASE WHEN len(tms) > 0 AND isfinite(tms[len(tms)]) THEN CAST(round_even(tms[len(tms)], 0) AS BIGINT) END AS gps_end_ts,
         CASE WHEN len("time") > 0 THEN "time"[1] END AS matched_start_ts,
         CASE WHEN len("time") > 0 THEN "time"[len("time")] END AS matched_end_ts
  FROM (
    SELECT trip_id, source_file, devid,
           list_transform(coalesce(lon, []::DOUBLE[]), lambda x: coalesce(x, 'NaN'::DOUBLE)) AS lon,
           list_transform(coalesce(lat, []::DOUBLE[]), lambda x: coalesce(x, 'NaN'::DOUBLE)) AS lat,
           list_transform(coalesce(tms, []::DOUBLE[]), lambda x: coalesce(x, 'NaN'::DOUBLE)) AS tms,
           coalesce(roads, []::BIGINT[]) AS roads,
           coalesce("time", []::BIGINT[]) AS "time",
           list_transform(coalesce(frac, []::DOUBLE[]), lambda x: coalesce(x, 'NaN'::DOUBLE)) AS frac,
           coalesce(route, []::BIGINT[]) AS route,
           list_filter(coalesce(route_heading, []::VARCHAR[]), lambda x: x IS NOT NULL) AS route_heading,
           list_filter(coalesce(route_geom, []::VARCHAR[]), lambda x: x IS NOT NULL) AS route_geom
    FROM read_raw_trips
  )
)

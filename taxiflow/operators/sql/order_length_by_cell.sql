-- Short and long trips by pickup cell and time period.
WITH counts AS (
  SELECT floor(pickup_lon / 0.01)::BIGINT || '_' || floor(pickup_lat / 0.01)::BIGINT AS grid_id, time_period_type,
         count(*) AS trip_cnt, count(*) FILTER (WHERE trip_distance_level = 'short') AS short_trip_cnt,
         count(*) FILTER (WHERE trip_distance_level IN ('long', 'extra_long')) AS long_trip_cnt,
         avg(trip_distance_km) AS avg_trip_distance_km, avg(trip_duration_min) AS avg_trip_duration_min
  FROM trip_profile JOIN trip_endpoints USING (trip_id)
  WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL
  GROUP BY ALL
)
SELECT grid_id, time_period_type, trip_cnt, short_trip_cnt, long_trip_cnt, short_trip_cnt / trip_cnt AS short_trip_ratio,
       long_trip_cnt / trip_cnt AS long_trip_ratio, avg_trip_distance_km, avg_trip_duration_min,
       row_number() OVER (PARTITION BY time_period_type ORDER BY short_trip_cnt DESC, grid_id) AS short_rank,
       row_number() OVER (PARTITION BY time_period_type ORDER BY long_trip_cnt DESC, grid_id) AS long_rank
FROM counts

-- Flows between map cells, joined with the flows back.
WITH flows AS (
  SELECT stat_date, floor(pickup_lon / 0.01)::BIGINT || '_' || floor(pickup_lat / 0.01)::BIGINT AS origin_grid_id,
         floor(dropoff_lon / 0.01)::BIGINT || '_' || floor(dropoff_lat / 0.01)::BIGINT AS dest_grid_id,
         count(*) AS trip_cnt, count(DISTINCT devid) AS vehicle_cnt, count(*) FILTER (WHERE peak_trip_flag) AS peak_trip_cnt,
         count(*) FILTER (WHERE night_trip_flag) AS night_trip_cnt, avg(trip_distance_km) AS avg_trip_distance_km,
         avg(trip_duration_min) AS avg_trip_duration_min
  FROM trip_profile JOIN trip_endpoints USING (trip_id)
  WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL AND dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL
  GROUP BY ALL
)
SELECT f.*, f.trip_cnt - ifnull(b.trip_cnt, 0) AS net_trip_cnt
FROM flows f LEFT JOIN flows b
  ON f.stat_date = b.stat_date AND f.origin_grid_id = b.dest_grid_id AND f.dest_grid_id = b.origin_grid_id

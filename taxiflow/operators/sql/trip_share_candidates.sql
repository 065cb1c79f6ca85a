-- Trips between the same cells in the same ten minutes, paired by falling distance.
WITH orders AS (
  SELECT trip_id, p.stat_date, epoch(p.biz_start_time)::BIGINT AS started, trip_distance_km,
         floor(pickup_lon / 0.01)::BIGINT || '_' || floor(pickup_lat / 0.01)::BIGINT AS origin_grid_id,
         floor(dropoff_lon / 0.01)::BIGINT || '_' || floor(dropoff_lat / 0.01)::BIGINT AS dest_grid_id
  FROM trip_profile p JOIN trip_endpoints USING (trip_id) JOIN trips_clean USING (trip_id)
  WHERE is_valid_trip AND trip_distance_km > 0
), placed AS (
  SELECT *, started // 600 AS batch, row_number() OVER (
    PARTITION BY stat_date, origin_grid_id, dest_grid_id, started // 600 ORDER BY round(trip_distance_km, 3) DESC, trip_id) AS place
  FROM orders WHERE started IS NOT NULL AND origin_grid_id IS NOT NULL AND dest_grid_id IS NOT NULL
)
SELECT a.stat_date, a.origin_grid_id, a.dest_grid_id, a.trip_id, b.trip_id AS shared_trip_id,
       abs(a.started - b.started) AS wait_s, b.trip_distance_km AS saved_km
FROM placed a JOIN placed b USING (stat_date, origin_grid_id, dest_grid_id, batch)
WHERE a.place % 2 = 1 AND b.place = a.place + 1

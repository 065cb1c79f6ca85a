-- The ten cells with most pickups and the ten with most dropoffs over all days.
SELECT role, position, grid_id, event_cnt FROM (
  SELECT 'pickup' AS role, grid_id, sum(pickup_trip_cnt) AS event_cnt,
         row_number() OVER (ORDER BY sum(pickup_trip_cnt) DESC, grid_id) AS position
  FROM region_hotspot_role_daily GROUP BY grid_id
  UNION ALL
  SELECT 'dropoff', grid_id, sum(dropoff_trip_cnt), row_number() OVER (ORDER BY sum(dropoff_trip_cnt) DESC, grid_id)
  FROM region_hotspot_role_daily GROUP BY grid_id
) WHERE position <= 10

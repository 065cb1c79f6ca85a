-- Vehicles by pickups within each demand area.
WITH pickups AS (
  SELECT area_id, area_cell_cnt, grid_id, devid, e.stat_date, trip_distance_km
  FROM od_grid_events e JOIN demand_areas ON grid_id = grid_x || '_' || grid_y JOIN trip_profile USING (trip_id, devid)
  WHERE event_type = 'pickup'
), everyone AS (
  SELECT area_id, count(*) AS n FROM od_grid_events JOIN demand_areas ON grid_id = grid_x || '_' || grid_y
  WHERE event_type = 'pickup' GROUP BY area_id
)
SELECT area_id, devid, count(*) AS pickup_trip_cnt, count(DISTINCT stat_date) AS active_day_cnt,
       sum(trip_distance_km) AS total_distance_km, count(*) / any_value(n) AS pickup_share,
       count(DISTINCT grid_id) / any_value(area_cell_cnt) AS cell_coverage_ratio,
       row_number() OVER (PARTITION BY area_id ORDER BY count(*) DESC, devid) AS rank_in_area
FROM pickups JOIN everyone USING (area_id)
GROUP BY area_id, devid

-- Cell-days with daily ranks by total, pickup and dropoff events (ties by grid_id as text).
SELECT stat_date, grid_id,
       row_number() OVER (PARTITION BY stat_date ORDER BY total_od_trip_cnt DESC, grid_id) AS rank_by_total_od,
       row_number() OVER (PARTITION BY stat_date ORDER BY pickup_trip_cnt DESC, grid_id) AS rank_by_pickup,
       row_number() OVER (PARTITION BY stat_date ORDER BY dropoff_trip_cnt DESC, grid_id) AS rank_by_dropoff,
       grid_center_lon, grid_center_lat, pickup_trip_cnt, dropoff_trip_cnt, total_od_trip_cnt, active_vehicle_cnt,
       night_od_trip_cnt, peak_od_trip_cnt, pickup_ratio, grid_role_bias, grid_activity_level
FROM region_grid_profile

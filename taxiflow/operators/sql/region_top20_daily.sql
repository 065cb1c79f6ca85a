-- The twenty busiest cells of each day.
SELECT stat_date, grid_id, rank_by_total_od, rank_by_pickup, rank_by_dropoff, grid_center_lon, grid_center_lat,
       pickup_trip_cnt, dropoff_trip_cnt, total_od_trip_cnt, active_vehicle_cnt, peak_od_trip_cnt, night_od_trip_cnt,
       pickup_ratio, grid_role_bias, grid_activity_level
FROM region_hotspot_role_daily WHERE rank_by_total_od <= 20

-- Daily top twenty cells with a marker weight scaled to the day's busiest cell.
SELECT stat_date, rank_by_total_od, grid_id, grid_center_lon, grid_center_lat, total_od_trip_cnt,
       greatest(600 * total_od_trip_cnt / max(total_od_trip_cnt) OVER (PARTITION BY stat_date), 50.0) AS marker_weight
FROM region_hotspot_role_daily WHERE rank_by_total_od <= 20

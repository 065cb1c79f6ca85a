-- Cell-days scored for dispatch priority from within-day tie-averaged percentile ranks.
SELECT stat_date, grid_id, grid_center_lon, grid_center_lat, total_od_trip_cnt, peak_od_trip_cnt, active_vehicle_cnt,
       od_per_vehicle, pickup_ratio, dispatch_score,
       CASE WHEN dispatch_score >= 0.75 THEN 'very_high' WHEN dispatch_score >= 0.55 THEN 'high'
            WHEN dispatch_score >= 0.35 THEN 'medium' ELSE 'normal' END AS dispatch_level
FROM (
  SELECT *,
         0.40 * ((rank() OVER (PARTITION BY stat_date ORDER BY total_od_trip_cnt)
                  + (count(*) OVER (PARTITION BY stat_date, total_od_trip_cnt) - 1) / 2.0) / count(*) OVER (PARTITION BY stat_date))
       + 0.35 * ((rank() OVER (PARTITION BY stat_date ORDER BY od_per_vehicle)
                  + (count(*) OVER (PARTITION BY stat_date, od_per_vehicle) - 1) / 2.0) / count(*) OVER (PARTITION BY stat_date))
       + 0.15 * ((rank() OVER (PARTITION BY stat_date ORDER BY peak_od_trip_cnt)
                  + (count(*) OVER (PARTITION BY stat_date, peak_od_trip_cnt) - 1) / 2.0) / count(*) OVER (PARTITION BY stat_date))
       + 0.10 * 2 * greatest(pickup_ratio - 0.5, 0.0) AS dispatch_score
  FROM (SELECT *, CASE WHEN active_vehicle_cnt = 0 THEN 0.0 ELSE total_od_trip_cnt / active_vehicle_cnt END AS od_per_vehicle
        FROM region_hotspot_role_daily)
)

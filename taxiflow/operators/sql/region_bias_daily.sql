-- Cell-days with peak and night shares and a regional bias type.
SELECT stat_date, grid_id, grid_center_lon, grid_center_lat, total_od_trip_cnt, peak_od_trip_cnt, night_od_trip_cnt,
       pickup_ratio, grid_role_bias, grid_activity_level, peak_share, night_share,
       CASE WHEN night_share >= 0.25 AND peak_share < 0.35 THEN 'night_active'
            WHEN peak_share >= 0.45 AND grid_role_bias = 'pickup_dominant' THEN 'commute_source'
            WHEN peak_share >= 0.45 AND grid_role_bias = 'dropoff_dominant' THEN 'commute_destination'
            WHEN grid_role_bias = 'pickup_dominant' THEN 'pickup_source'
            WHEN grid_role_bias = 'dropoff_dominant' THEN 'dropoff_sink' ELSE 'balanced_mixed' END AS region_bias_type
FROM (SELECT *, peak_od_trip_cnt / total_od_trip_cnt AS peak_share, night_od_trip_cnt / total_od_trip_cnt AS night_share
      FROM region_grid_profile)

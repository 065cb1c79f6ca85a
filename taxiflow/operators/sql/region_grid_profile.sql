-- Per map cell and business day.
SELECT CAST(grid_x AS VARCHAR) || '_' || CAST(grid_y AS VARCHAR) AS grid_id, stat_date,
       (2 * grid_x + 1) / 200.0 AS grid_center_lon, (2 * grid_y + 1) / 200.0 AS grid_center_lat,
       pickup_trip_cnt, dropoff_trip_cnt, pickup_trip_cnt + dropoff_trip_cnt AS total_od_trip_cnt,
       active_vehicle_cnt, night_od_trip_cnt, peak_od_trip_cnt,
       pickup_trip_cnt / (pickup_trip_cnt + dropoff_trip_cnt) AS pickup_ratio,
       CASE WHEN pickup_trip_cnt / (pickup_trip_cnt + dropoff_trip_cnt) >= 0.60 THEN 'pickup_dominant'
            WHEN pickup_trip_cnt / (pickup_trip_cnt + dropoff_trip_cnt) <= 0.40 THEN 'dropoff_dominant'
            ELSE 'balanced' END AS grid_role_bias,
       CASE WHEN pickup_trip_cnt + dropoff_trip_cnt < 26 THEN 'long_tail' WHEN pickup_trip_cnt + dropoff_trip_cnt < 171 THEN 'normal'
            WHEN pickup_trip_cnt + dropoff_trip_cnt < 1127 THEN 'active' ELSE 'hotspot' END AS grid_activity_level
FROM (
  SELECT stat_date, grid_x, grid_y, count(*) FILTER (WHERE event_type = 'pickup') AS pickup_trip_cnt,
         count(*) FILTER (WHERE event_type = 'dropoff') AS dropoff_trip_cnt,
         count(DISTINCT devid) AS active_vehicle_cnt,
         count(*) FILTER (WHERE night_trip_flag) AS night_od_trip_cnt,
         count(*) FILTER (WHERE peak_trip_flag) AS peak_od_trip_cnt
  FROM od_grid_events GROUP BY stat_date, grid_x, grid_y
)

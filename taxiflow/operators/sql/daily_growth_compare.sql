-- Daily overview with the previous observed day's values and day-over-day changes.
SELECT *,
       CASE WHEN total_trip_cnt_prev_day IS NULL OR total_trip_cnt_prev_day = 0 THEN NULL
            ELSE (total_trip_cnt - total_trip_cnt_prev_day) / total_trip_cnt_prev_day END AS trip_cnt_dod_growth,
       CASE WHEN active_vehicle_cnt_prev_day IS NULL OR active_vehicle_cnt_prev_day = 0 THEN NULL
            ELSE (active_vehicle_cnt - active_vehicle_cnt_prev_day) / active_vehicle_cnt_prev_day END AS active_vehicle_dod_growth,
       global_avg_speed_kmh - global_avg_speed_kmh_prev_day AS speed_dod_change
FROM (
  SELECT *, lag(total_trip_cnt) OVER (ORDER BY stat_date) AS total_trip_cnt_prev_day,
         lag(active_vehicle_cnt) OVER (ORDER BY stat_date) AS active_vehicle_cnt_prev_day,
         lag(global_avg_speed_kmh) OVER (ORDER BY stat_date) AS global_avg_speed_kmh_prev_day
  FROM daily_overview
)

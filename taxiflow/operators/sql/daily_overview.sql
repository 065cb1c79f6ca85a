-- Per business day: vehicles, trips, distance, duration, two speeds, active vehicles, peak-slot trips, busiest hour.
SELECT v.stat_date, active_vehicle_cnt, total_trip_cnt, total_distance_km, total_duration_min,
       avg_vehicle_speed_kmh, night_active_vehicle_cnt, peak_active_vehicle_cnt,
       CASE WHEN total_duration_min <> 0 THEN total_distance_km / (total_duration_min / 60.0) END AS global_avg_speed_kmh,
       coalesce(p.peak_trip_cnt, 0) AS peak_trip_cnt, h.biz_hour AS hourly_peak_hour, h.trip_cnt AS hourly_peak_trip_cnt
FROM (
  SELECT stat_date, count(*) AS active_vehicle_cnt, coalesce(sum(trip_cnt), 0) AS total_trip_cnt,
         coalesce(sum(total_distance_km), 0.0) AS total_distance_km,
         coalesce(sum(total_duration_min), 0.0) AS total_duration_min,
         avg(avg_speed_kmh) AS avg_vehicle_speed_kmh,
         count(*) FILTER (WHERE night_activity_flag) AS night_active_vehicle_cnt,
         count(*) FILTER (WHERE peak_activity_flag) AS peak_active_vehicle_cnt
  FROM vehicle_day_profile GROUP BY stat_date
) v
LEFT JOIN (
  SELECT stat_date, sum(trip_cnt) FILTER (WHERE time_period_type IN ('morning_peak', 'evening_peak')) AS peak_trip_cnt
  FROM time_slot_profile GROUP BY stat_date
) p ON p.stat_date = v.stat_date
LEFT JOIN (
  SELECT stat_date, biz_hour, trip_cnt,
         row_number() OVER (PARTITION BY stat_date ORDER BY trip_cnt DESC, biz_hour) AS rn
  FROM time_slot_profile
) h ON h.stat_date = v.stat_date AND h.rn = 1

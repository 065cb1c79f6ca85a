-- Vehicles per activity level x dominant period.
SELECT *, core_driver_cnt / vehicle_cnt AS core_driver_ratio, full_attendance_cnt / vehicle_cnt AS full_attendance_ratio
FROM (
  SELECT driver_activity_level, dominant_time_period_5d, count(*) AS vehicle_cnt,
         avg(total_trip_cnt) AS avg_total_trip_cnt, avg(total_distance_km) AS avg_total_distance_km,
         avg(avg_speed_kmh) AS avg_speed_kmh, avg(night_trip_ratio_5d) AS avg_night_trip_ratio_5d,
         avg(peak_trip_ratio_5d) AS avg_peak_trip_ratio_5d,
         count(*) FILTER (WHERE core_driver_flag) AS core_driver_cnt,
         count(*) FILTER (WHERE full_attendance_flag) AS full_attendance_cnt
  FROM vehicle_profile_5d GROUP BY driver_activity_level, dominant_time_period_5d
)

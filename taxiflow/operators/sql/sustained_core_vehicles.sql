-- Core drivers active on all five days.
SELECT devid, active_day_cnt, total_trip_cnt, avg_daily_trip_cnt, total_distance_km
FROM vehicle_5d_profile WHERE core_driver_flag AND full_attendance_flag

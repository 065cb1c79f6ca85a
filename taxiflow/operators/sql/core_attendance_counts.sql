-- Number of core drivers and of full-attendance drivers.
SELECT count(*) FILTER (WHERE core_driver_flag) AS core_driver_cnt,
       count(*) FILTER (WHERE full_attendance_flag) AS full_attendance_cnt
FROM vehicle_profile_5d

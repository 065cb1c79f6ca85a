-- The twenty best-ranked vehicles.
SELECT rank_by_total_trip_cnt, devid, total_trip_cnt, active_day_cnt, driver_activity_level
FROM vehicle_profile_5d WHERE rank_by_total_trip_cnt <= 20

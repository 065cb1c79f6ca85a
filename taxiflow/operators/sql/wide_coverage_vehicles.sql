-- Vehicle-days with more than 20 distinct roads and more than 3 trips.
SELECT devid, stat_date, road_coverage_cnt, trip_cnt, total_distance_km
FROM vehicle_day_profile WHERE road_coverage_cnt > 20 AND trip_cnt > 3

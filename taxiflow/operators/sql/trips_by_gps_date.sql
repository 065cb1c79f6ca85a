-- Trips per vehicle and UTC calendar date of the GPS start.
SELECT devid, CAST(gps_start_time_utc AS DATE) AS gps_date, count(*) AS trip_cnt
FROM trips_clean GROUP BY devid, CAST(gps_start_time_utc AS DATE)

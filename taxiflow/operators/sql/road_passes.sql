-- Valid matched segments with a road, with their trip's vehicle, date, start hour, period and flags.
SELECT s.trip_id, s.segment_index, s.road_id, b.devid, b.stat_date, b.biz_start_hour, b.time_period_type,
       b.night_trip_flag, b.morning_peak_trip_flag, b.evening_peak_trip_flag, b.peak_trip_flag
FROM matched_segments_clean s JOIN trip_business_time b ON b.trip_id = s.trip_id
WHERE s.segment_is_valid AND s.road_id IS NOT NULL

-- Each vehicle-day with an operating style and its rank in the day by trips.
SELECT stat_date, devid, trip_cnt, matched_trip_cnt, matched_trip_ratio, total_distance_km, total_duration_min,
       avg_trip_distance_km, avg_trip_duration_min, avg_speed_kmh, active_hour_cnt, road_coverage_cnt,
       night_trip_cnt, night_trip_ratio, morning_peak_trip_cnt, evening_peak_trip_cnt, peak_trip_cnt,
       peak_trip_ratio, dominant_time_period, trip_frequency_level, night_activity_flag, peak_activity_flag,
       CASE WHEN night_activity_flag AND NOT peak_activity_flag THEN 'night_shift'
            WHEN peak_activity_flag AND NOT night_activity_flag THEN 'peak_shift'
            WHEN trip_frequency_level IN ('high', 'very_high') AND active_hour_cnt >= 8 THEN 'intensive_operation'
            ELSE 'balanced_operation' END AS operation_style_type,
       row_number() OVER (PARTITION BY stat_date ORDER BY trip_cnt DESC, devid ASC NULLS LAST) AS rank_by_trip_cnt_in_day
FROM vehicle_day_profile

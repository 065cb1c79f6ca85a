-- Vehicle-days breaking a low-match, high-speed or night-overactivity rule.
SELECT stat_date, devid, trip_cnt, matched_trip_ratio, avg_speed_kmh, night_trip_ratio, trip_frequency_level,
       night_activity_flag, peak_activity_flag, low_match_flag, high_speed_flag, night_overactive_flag,
       CASE WHEN CAST(low_match_flag AS INTEGER) + CAST(high_speed_flag AS INTEGER) + CAST(night_overactive_flag AS INTEGER) >= 2 THEN 'mixed'
            WHEN low_match_flag THEN 'match_quality' WHEN high_speed_flag THEN 'speed_outlier'
            ELSE 'night_operation' END AS abnormal_type,
       array_to_string(list_filter([CASE WHEN low_match_flag THEN 'low_match_ratio' END,
                                    CASE WHEN high_speed_flag THEN 'high_avg_speed' END,
                                    CASE WHEN night_overactive_flag THEN 'night_overactive' END],
                                   lambda r: r IS NOT NULL), '|') AS abnormal_reason
FROM (
  SELECT *, coalesce(matched_trip_ratio < 0.5, false) AS low_match_flag,
         coalesce(avg_speed_kmh > 40, false) AS high_speed_flag,
         coalesce(night_activity_flag AND trip_frequency_level IN ('high', 'very_high'), false) AS night_overactive_flag
  FROM vehicle_day_profile
)
WHERE low_match_flag OR high_speed_flag OR night_overactive_flag

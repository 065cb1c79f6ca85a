-- Per vehicle and business day (a NULL devid is its own group).
SELECT a.devid, a.stat_date, trip_cnt, matched_trip_cnt, matched_trip_cnt / trip_cnt AS matched_trip_ratio,
       total_distance_km, total_duration_min,
       total_distance_km / trip_cnt AS avg_trip_distance_km, total_duration_min / trip_cnt AS avg_trip_duration_min,
       CASE WHEN total_duration_min > 0 THEN total_distance_km / (total_duration_min / 60.0) END AS avg_speed_kmh,
       active_hour_cnt, coalesce(c.road_coverage_cnt, 0) AS road_coverage_cnt,
       night_trip_cnt, night_trip_cnt / trip_cnt AS night_trip_ratio,
       morning_peak_trip_cnt, evening_peak_trip_cnt, peak_trip_cnt, peak_trip_cnt / trip_cnt AS peak_trip_ratio,
       p.dominant_time_period,
       CASE WHEN trip_cnt < 14 THEN 'low' WHEN trip_cnt < 20 THEN 'medium' WHEN trip_cnt < 28 THEN 'high'
            ELSE 'very_high' END AS trip_frequency_level,
       night_trip_cnt / trip_cnt >= 0.22 AS night_activity_flag,
       peak_trip_cnt / trip_cnt >= 0.39 AS peak_activity_flag
FROM (
  SELECT devid, stat_date, count(*) AS trip_cnt, count(*) FILTER (WHERE has_matched_segments) AS matched_trip_cnt,
         sum(trip_distance_km) AS total_distance_km, sum(trip_duration_min) AS total_duration_min,
         count(DISTINCT biz_start_hour) AS active_hour_cnt,
         count(*) FILTER (WHERE night_trip_flag) AS night_trip_cnt,
         count(*) FILTER (WHERE morning_peak_trip_flag) AS morning_peak_trip_cnt,
         count(*) FILTER (WHERE evening_peak_trip_flag) AS evening_peak_trip_cnt,
         count(*) FILTER (WHERE peak_trip_flag) AS peak_trip_cnt
  FROM trip_profile GROUP BY devid, stat_date
) a
LEFT JOIN road_coverage c ON c.grain = 'vehicle_day' AND c.devid = a.devid AND c.stat_date = a.stat_date
LEFT JOIN dominant_period p ON p.grain = 'vehicle_day' AND p.devid = a.devid AND p.stat_date = a.stat_date

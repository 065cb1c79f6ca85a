-- Per vehicle over the whole input (a NULL devid is its own group).
SELECT a.devid, active_day_cnt, total_trip_cnt, total_trip_cnt / active_day_cnt AS avg_daily_trip_cnt,
       total_distance_km, total_duration_min, total_distance_km / total_trip_cnt AS avg_trip_distance_km,
       CASE WHEN total_duration_min > 0 THEN total_distance_km / (total_duration_min / 60.0) END AS avg_speed_kmh,
       night_cnt / total_trip_cnt AS night_trip_ratio_5d, peak_cnt / total_trip_cnt AS peak_trip_ratio_5d,
       coalesce(c.road_coverage_cnt, 0) AS road_coverage_cnt_5d,
       p.dominant_time_period AS dominant_time_period_5d,
       CASE WHEN total_trip_cnt < 65 THEN 'low' WHEN total_trip_cnt < 84 THEN 'medium'
            WHEN total_trip_cnt < 116 THEN 'high' ELSE 'core' END AS driver_activity_level,
       total_trip_cnt >= 116 AS core_driver_flag, active_day_cnt = 5 AS full_attendance_flag
FROM (
  SELECT devid, count(DISTINCT stat_date) AS active_day_cnt, count(*) AS total_trip_cnt,
         sum(trip_distance_km) AS total_distance_km, sum(trip_duration_min) AS total_duration_min,
         count(*) FILTER (WHERE night_trip_flag) AS night_cnt, count(*) FILTER (WHERE peak_trip_flag) AS peak_cnt
  FROM trip_profile GROUP BY devid
) a
LEFT JOIN road_coverage c ON c.grain = 'vehicle' AND c.devid = a.devid
LEFT JOIN dominant_period p ON p.grain = 'vehicle' AND p.devid = a.devid

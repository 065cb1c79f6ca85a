-- Every observed business date x hour 0-23, empty slots as zeros.
SELECT strftime(g.stat_date, '%Y-%m-%d') || '_' || lpad(CAST(g.h AS VARCHAR), 2, '0') AS time_range_id,
       g.stat_date, CAST(g.h AS INTEGER) AS biz_hour,
       CASE WHEN g.h IN (22, 23, 0, 1, 2, 3, 4, 5) THEN 'night' WHEN g.h IN (7, 8, 9) THEN 'morning_peak'
            WHEN g.h BETWEEN 10 AND 16 THEN 'daytime' WHEN g.h IN (17, 18, 19) THEN 'evening_peak'
            ELSE 'shoulder' END AS time_period_type,
       coalesce(s.trip_cnt, 0) AS trip_cnt, coalesce(s.matched_trip_cnt, 0) AS matched_trip_cnt,
       coalesce(s.vehicle_cnt, 0) AS vehicle_cnt,
       coalesce(s.dist, 0.0) AS total_distance_km, coalesce(s.dur, 0.0) AS total_duration_min,
       CASE WHEN coalesce(s.trip_cnt, 0) = 0 THEN 0.0 ELSE s.dist / s.trip_cnt END AS avg_trip_distance_km,
       CASE WHEN coalesce(s.trip_cnt, 0) = 0 THEN 0.0 ELSE s.dur / s.trip_cnt END AS avg_trip_duration_min,
       CASE WHEN coalesce(s.dur, 0.0) > 0 THEN coalesce(s.dist, 0.0) / (s.dur / 60.0) ELSE 0.0 END AS avg_speed_kmh,
       coalesce(c.road_coverage_cnt, 0) AS road_coverage_cnt,
       CASE WHEN coalesce(s.trip_cnt, 0) < 5936 THEN 'low' WHEN s.trip_cnt < 9612 THEN 'medium'
            WHEN s.trip_cnt < 15022 THEN 'high' ELSE 'hot' END AS slot_activity_level
FROM (SELECT DISTINCT stat_date, h FROM trip_profile, range(0, 24) AS r(h)) g
LEFT JOIN (
  SELECT stat_date, biz_start_hour, count(*) AS trip_cnt, count(*) FILTER (WHERE has_matched_segments) AS matched_trip_cnt,
         count(DISTINCT devid) AS vehicle_cnt, sum(trip_distance_km) AS dist, sum(trip_duration_min) AS dur
  FROM trip_profile WHERE biz_start_hour IS NOT NULL GROUP BY stat_date, biz_start_hour
) s ON s.stat_date = g.stat_date AND s.biz_start_hour = g.h
LEFT JOIN road_coverage c ON c.grain = 'date_hour' AND c.stat_date = g.stat_date AND c.biz_hour = g.h

-- Per day: trips, unmatched and very fast trips with ratios, vehicles with a low match ratio.
SELECT t.stat_date, total_trip_cnt, unmatched_trip_cnt, very_fast_trip_cnt,
       unmatched_trip_cnt / total_trip_cnt AS unmatched_trip_ratio, very_fast_trip_cnt / total_trip_cnt AS very_fast_trip_ratio,
       coalesce(l.n, 0) AS low_match_vehicle_cnt
FROM (
  SELECT stat_date, count(*) AS total_trip_cnt, count(*) FILTER (WHERE NOT has_matched_segments) AS unmatched_trip_cnt,
         count(*) FILTER (WHERE trip_speed_level = 'very_fast') AS very_fast_trip_cnt
  FROM trip_profile GROUP BY stat_date
) t
LEFT JOIN (SELECT stat_date, count(*) FILTER (WHERE matched_trip_ratio < 0.5) AS n FROM vehicle_day_profile GROUP BY stat_date) l
  ON l.stat_date = t.stat_date

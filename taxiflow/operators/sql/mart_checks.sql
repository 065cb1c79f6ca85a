-- Coverage, reconciliation and sign checks over the marts, as one row.
SELECT o.stat_date_min, o.stat_date_max, o.stat_date_distinct_cnt, h.hourly_row_cnt,
       o.stat_date_distinct_cnt * 24 AS expected_hourly_row_cnt,
       h.hourly_row_cnt = o.stat_date_distinct_cnt * 24 AS hourly_coverage_ok,
       (SELECT count(*) FROM peak_window_top3_daily) AS peak_top3_row_cnt,
       (SELECT count(*) FROM road_top20_daily) AS road_top20_row_cnt,
       (SELECT count(*) FROM region_top20_daily) AS region_top20_row_cnt,
       (SELECT count(*) FROM abnormal_vehicle_daily_detail)
         = (SELECT coalesce(sum(abnormal_vehicle_cnt), 0) FROM abnormal_vehicle_daily_summary) AS abnormal_summary_matches_detail,
       o.negative_trip_cnt_in_overview, o.negative_speed_in_overview, h.negative_trip_cnt_in_hourly
FROM (SELECT min(stat_date) AS stat_date_min, max(stat_date) AS stat_date_max, count(DISTINCT stat_date) AS stat_date_distinct_cnt,
             count(*) FILTER (WHERE total_trip_cnt < 0) AS negative_trip_cnt_in_overview,
             count(*) FILTER (WHERE global_avg_speed_kmh < 0) AS negative_speed_in_overview
      FROM daily_overview) o,
     (SELECT count(*) AS hourly_row_cnt, count(*) FILTER (WHERE trip_cnt < 0) AS negative_trip_cnt_in_hourly FROM hourly_trend) h

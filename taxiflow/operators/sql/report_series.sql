-- Date-labelled series behind the daily, growth, hourly and top-hour charts, in long form.
SELECT chart, series, strftime(stat_date, '%Y-%m-%d') AS date_label, CAST(x AS INTEGER) AS x, CAST(value AS DOUBLE) AS value
FROM (
  SELECT '01' AS chart, 'total_trip_cnt' AS series, stat_date, NULL AS x, total_trip_cnt AS value FROM daily_overview
  UNION ALL SELECT '01', 'active_vehicle_cnt', stat_date, NULL, active_vehicle_cnt FROM daily_overview
  UNION ALL SELECT '02', 'global_avg_speed_kmh', stat_date, NULL, global_avg_speed_kmh FROM daily_overview
  UNION ALL SELECT '02', 'avg_vehicle_speed_kmh', stat_date, NULL, avg_vehicle_speed_kmh FROM daily_overview
  UNION ALL SELECT '03', 'night_active_vehicle_cnt', stat_date, NULL, night_active_vehicle_cnt FROM daily_overview
  UNION ALL SELECT '03', 'peak_active_vehicle_cnt', stat_date, NULL, peak_active_vehicle_cnt FROM daily_overview
  UNION ALL SELECT '04', 'trip_cnt_dod_growth', stat_date, NULL, coalesce(trip_cnt_dod_growth, 0) FROM daily_growth_compare
  UNION ALL SELECT '04', 'active_vehicle_dod_growth', stat_date, NULL, coalesce(active_vehicle_dod_growth, 0) FROM daily_growth_compare
  UNION ALL SELECT '05', 'speed_dod_change', stat_date, NULL, coalesce(speed_dod_change, 0) FROM daily_growth_compare
  UNION ALL SELECT '06', 'trip_cnt', stat_date, biz_hour, trip_cnt FROM hourly_trend
  UNION ALL SELECT '07', 'vehicle_cnt', stat_date, biz_hour, vehicle_cnt FROM hourly_trend
  UNION ALL SELECT '08', 'avg_speed_kmh', stat_date, biz_hour, avg_speed_kmh FROM hourly_trend
  UNION ALL SELECT '10', 'trip_cnt', stat_date, rank_in_day, trip_cnt FROM peak_window_top3_daily
  UNION ALL SELECT '11', 'trip_share_in_day', stat_date, rank_in_day, trip_share_in_day FROM peak_window_top3_daily
)

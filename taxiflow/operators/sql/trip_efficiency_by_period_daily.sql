-- Period summary with ranks in the day by mean speed and by mean duration.
SELECT stat_date, time_period_type, trip_cnt, trip_ratio_in_day, avg_trip_distance_km, avg_trip_duration_min,
       avg_speed_kmh, avg_unique_road_cnt, avg_road_repeat_ratio, avg_forward_edge_ratio,
       row_number() OVER (PARTITION BY stat_date ORDER BY avg_speed_kmh DESC NULLS LAST, time_period_type) AS speed_rank_in_day,
       row_number() OVER (PARTITION BY stat_date ORDER BY avg_trip_duration_min DESC NULLS LAST, time_period_type) AS duration_rank_in_day
FROM time_period_summary_daily

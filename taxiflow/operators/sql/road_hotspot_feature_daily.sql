-- Road-day profile with peak passes and daily ranks by passes, vehicles and trips.
SELECT stat_date, road_id,
       row_number() OVER (PARTITION BY stat_date ORDER BY pass_cnt DESC, road_id) AS rank_by_pass_cnt,
       row_number() OVER (PARTITION BY stat_date ORDER BY vehicle_cnt DESC, road_id) AS rank_by_vehicle_cnt,
       row_number() OVER (PARTITION BY stat_date ORDER BY trip_cnt DESC, road_id) AS rank_by_trip_cnt,
       pass_cnt, vehicle_cnt, trip_cnt, morning_peak_pass_cnt, evening_peak_pass_cnt,
       morning_peak_pass_cnt + evening_peak_pass_cnt AS peak_pass_cnt, night_pass_cnt, peak_pass_ratio,
       forward_edge_cnt, backward_edge_cnt, forward_ratio, direction_bias, road_activity_level, peak_bias_type
FROM road_day_profile

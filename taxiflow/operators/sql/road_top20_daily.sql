-- The twenty most-passed roads of each day, with their full-table ranks.
SELECT stat_date, road_id, rank_by_pass_cnt, rank_by_vehicle_cnt, rank_by_trip_cnt, pass_cnt, vehicle_cnt, trip_cnt,
       peak_pass_cnt, night_pass_cnt, peak_pass_ratio, direction_bias, road_activity_level, peak_bias_type
FROM road_hotspot_feature_daily WHERE rank_by_pass_cnt <= 20

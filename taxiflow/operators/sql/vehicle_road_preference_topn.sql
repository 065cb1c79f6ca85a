-- Top roads per vehicle with a preference score.
SELECT *, pass_ratio * active_day_cnt_on_road AS preference_score FROM vehicle_road_preference

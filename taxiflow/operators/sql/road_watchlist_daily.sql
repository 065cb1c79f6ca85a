-- Every road-day scored for flow, peak sensitivity and direction imbalance.
SELECT stat_date, road_id, pass_cnt, vehicle_cnt, trip_cnt, peak_pass_ratio, direction_bias, road_activity_level,
       peak_bias_type, flow_score, peak_sensitivity_score, direction_imbalance_score, watch_score,
       CASE WHEN watch_score >= 0.75 THEN 'critical' WHEN watch_score >= 0.55 THEN 'high'
            WHEN watch_score >= 0.35 THEN 'medium' ELSE 'normal' END AS watch_level,
       CASE WHEN peak_pass_ratio >= 0.5 AND direction_bias <> 'balanced' THEN 'peak_and_directional'
            WHEN peak_pass_ratio >= 0.5 THEN 'peak_sensitive'
            WHEN direction_bias <> 'balanced' THEN 'directional_bias'
            WHEN road_activity_level = 'hot' THEN 'high_activity' ELSE 'normal_watch' END AS watch_reason
FROM (
  SELECT *, 0.50 * flow_score + 0.30 * peak_sensitivity_score + 0.20 * direction_imbalance_score AS watch_score
  FROM (
    SELECT *,
           CASE WHEN max(rank_by_pass_cnt) OVER (PARTITION BY stat_date) <= 1 THEN 0.0
                ELSE 1.0 - (rank_by_pass_cnt - 1) / (max(rank_by_pass_cnt) OVER (PARTITION BY stat_date) - 1) END
             AS flow_score,
           coalesce(peak_pass_ratio, 0.0) AS peak_sensitivity_score,
           2 * abs(coalesce(forward_ratio, 0.5) - 0.5) AS direction_imbalance_score
    FROM road_hotspot_feature_daily
  )
)

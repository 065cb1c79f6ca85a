-- How concentrated each vehicle's driving is on its top roads.
SELECT v.devid, v.active_day_cnt, v.total_trip_cnt, v.driver_activity_level, v.road_coverage_cnt_5d,
       coalesce(t.top1, 0.0) AS top1_pass_ratio,
       coalesce(t.r1, 0.0) + coalesce(t.r2, 0.0) + coalesce(t.r3, 0.0) AS top3_pass_ratio_sum,
       coalesce(t.core_cnt, 0) AS core_route_cnt, coalesce(t.freq_cnt, 0) AS frequent_route_cnt,
       CASE WHEN coalesce(t.r1, 0.0) + coalesce(t.r2, 0.0) + coalesce(t.r3, 0.0) >= 0.60 THEN 'very_stable'
            WHEN coalesce(t.r1, 0.0) + coalesce(t.r2, 0.0) + coalesce(t.r3, 0.0) >= 0.40 THEN 'stable'
            WHEN coalesce(t.r1, 0.0) + coalesce(t.r2, 0.0) + coalesce(t.r3, 0.0) >= 0.25 THEN 'mixed'
            ELSE 'diversified' END AS route_stability_level
FROM vehicle_profile_5d v
LEFT JOIN (
  SELECT devid, max(pass_ratio) AS top1,
         max(pass_ratio) FILTER (WHERE rank_in_device = 1) AS r1,
         max(pass_ratio) FILTER (WHERE rank_in_device = 2) AS r2,
         max(pass_ratio) FILTER (WHERE rank_in_device = 3) AS r3,
         count(*) FILTER (WHERE preference_level = 'core_route') AS core_cnt,
         count(*) FILTER (WHERE preference_level = 'frequent_route') AS freq_cnt
  FROM vehicle_road_preference_topn GROUP BY devid
) t ON t.devid = v.devid

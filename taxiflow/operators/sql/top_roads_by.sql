-- Per day, the twenty roads highest on pass count and on peak pass count.
SELECT metric, stat_date, position, road_id, metric_value FROM (
  SELECT 'pass_cnt' AS metric, stat_date, road_id, pass_cnt AS metric_value,
         row_number() OVER (PARTITION BY stat_date ORDER BY pass_cnt DESC, road_id) AS position
  FROM road_hotspot_feature_daily
  UNION ALL
  SELECT 'peak_pass_cnt', stat_date, road_id, peak_pass_cnt,
         row_number() OVER (PARTITION BY stat_date ORDER BY peak_pass_cnt DESC, road_id)
  FROM road_hotspot_feature_daily
) WHERE position <= 20

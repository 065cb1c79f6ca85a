-- Each vehicle's ten most-passed roads.
SELECT devid, road_id, rank_in_device, pass_cnt, pass_ratio, active_day_cnt_on_road,
       CASE WHEN rank_in_device <= 3 THEN 'core_route' ELSE 'frequent_route' END AS preference_level
FROM (
  SELECT devid, road_id, count(*) AS pass_cnt, count(DISTINCT stat_date) AS active_day_cnt_on_road,
         count(*) / sum(count(*)) OVER (PARTITION BY devid) AS pass_ratio,
         row_number() OVER (PARTITION BY devid ORDER BY count(*) DESC, road_id) AS rank_in_device
  FROM road_passes WHERE devid IS NOT NULL GROUP BY devid, road_id
) WHERE rank_in_device <= 10

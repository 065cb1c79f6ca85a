-- Cell-days per role class.
SELECT grid_role_bias, count(*) AS cell_day_cnt FROM region_hotspot_role_daily GROUP BY grid_role_bias

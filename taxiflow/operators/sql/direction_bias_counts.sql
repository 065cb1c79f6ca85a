-- Road-days per direction bias.
SELECT direction_bias, count(*) AS road_day_cnt FROM road_hotspot_feature_daily GROUP BY direction_bias

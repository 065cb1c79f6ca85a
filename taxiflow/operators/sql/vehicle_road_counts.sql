-- Matched segments per vehicle and road, no validity filter.
SELECT devid, road_id, count(*) AS segment_cnt FROM matched_segments_clean GROUP BY devid, road_id

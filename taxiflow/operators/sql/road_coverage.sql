-- Distinct roads per vehicle-day, per vehicle and per date-hour.
SELECT 'vehicle_day' AS grain, devid, stat_date, CAST(NULL AS INTEGER) AS biz_hour,
       count(DISTINCT road_id) AS road_coverage_cnt
FROM road_passes WHERE devid IS NOT NULL GROUP BY devid, stat_date
UNION ALL
SELECT 'vehicle', devid, CAST(NULL AS DATE), CAST(NULL AS INTEGER), count(DISTINCT road_id)
FROM road_passes WHERE devid IS NOT NULL GROUP BY devid
UNION ALL
SELECT 'date_hour', CAST(NULL AS BIGINT), stat_date, biz_start_hour, count(DISTINCT road_id)
FROM road_passes GROUP BY stat_date, biz_start_hour

-- Most frequent period per vehicle-day and per vehicle; ties to the alphabetically first label.
SELECT grain, devid, stat_date, dominant_time_period, dominant_trip_cnt FROM (
  SELECT 'vehicle_day' AS grain, devid, stat_date, time_period_type AS dominant_time_period,
         count(*) AS dominant_trip_cnt,
         row_number() OVER (PARTITION BY devid, stat_date ORDER BY count(*) DESC, time_period_type) AS rn
  FROM trip_profile WHERE devid IS NOT NULL GROUP BY devid, stat_date, time_period_type
) WHERE rn = 1
UNION ALL
SELECT grain, devid, stat_date, dominant_time_period, dominant_trip_cnt FROM (
  SELECT 'vehicle' AS grain, devid, CAST(NULL AS DATE) AS stat_date, time_period_type AS dominant_time_period,
         count(*) AS dominant_trip_cnt,
         row_number() OVER (PARTITION BY devid ORDER BY count(*) DESC, time_period_type) AS rn
  FROM trip_profile WHERE devid IS NOT NULL GROUP BY devid, time_period_type
) WHERE rn = 1

-- Business date, start / end instant and hour (UTC+8 wall clock), period, flags and duration per trip.
SELECT trip_id, devid, source_file, stat_date, biz_start_time, biz_end_time, biz_start_hour, biz_end_hour,
       time_period_type,
       time_period_type = 'night' AS night_trip_flag,
       time_period_type = 'morning_peak' AS morning_peak_trip_flag,
       time_period_type = 'evening_peak' AS evening_peak_trip_flag,
       time_period_type IN ('morning_peak', 'evening_peak') AS peak_trip_flag,
       trip_duration_min
FROM (
  SELECT *,
         CASE WHEN biz_start_hour IN (22, 23, 0, 1, 2, 3, 4, 5) THEN 'night'
              WHEN biz_start_hour IN (7, 8, 9) THEN 'morning_peak'
              WHEN biz_start_hour BETWEEN 10 AND 16 THEN 'daytime'
              WHEN biz_start_hour IN (17, 18, 19) THEN 'evening_peak'
              ELSE 'shoulder' END AS time_period_type
  FROM (
    SELECT t.trip_id, t.devid, t.source_file, r.stat_date,
           make_timestamp(bs * 1000000) AS biz_start_time, make_timestamp(be * 1000000) AS biz_end_time,
           CAST(((bs + 28800) // 3600) % 24 AS INTEGER) AS biz_start_hour,
           CAST(((be + 28800) // 3600) % 24 AS INTEGER) AS biz_end_hour,
           (t.gps_end_ts - t.gps_start_ts) / 60.0 AS trip_duration_min
    FROM (SELECT *, coalesce(matched_start_ts, gps_start_ts - 28800) AS bs,
                 coalesce(matched_end_ts, gps_end_ts - 28800) AS be FROM trips_clean) t
    JOIN read_raw_trips r ON r.trip_id = t.trip_id
  )
)

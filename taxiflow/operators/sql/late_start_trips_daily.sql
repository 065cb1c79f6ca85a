-- Per business day: trips whose start date on the UTC+8 wall clock is before or after the file's date.
SELECT stat_date, count(*) AS total_trip_cnt,
       count(*) FILTER (WHERE CAST(biz_start_time + INTERVAL 8 HOUR AS DATE) < stat_date) AS late_start_trip_cnt,
       count(*) FILTER (WHERE CAST(biz_start_time + INTERVAL 8 HOUR AS DATE) > stat_date) AS next_day_start_trip_cnt,
       count(*) FILTER (WHERE biz_start_time IS NULL) AS unknown_start_trip_cnt,
       count(*) FILTER (WHERE CAST(biz_start_time + INTERVAL 8 HOUR AS DATE) < stat_date) / count(*) AS late_start_trip_ratio
FROM trip_profile GROUP BY stat_date

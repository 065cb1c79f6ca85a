-- Per day with abnormal vehicle-days: their number in total and per rule.
SELECT stat_date, count(*) AS abnormal_vehicle_cnt, count(*) FILTER (WHERE low_match_flag) AS low_match_vehicle_cnt,
       count(*) FILTER (WHERE high_speed_flag) AS high_speed_vehicle_cnt,
       count(*) FILTER (WHERE night_overactive_flag) AS night_overactive_vehicle_cnt
FROM abnormal_vehicle_daily_detail GROUP BY stat_date

-- The three busiest hours of each business day.
SELECT stat_date, rank_in_day, biz_hour, time_period_type, trip_cnt, vehicle_cnt, avg_speed_kmh, trip_share_in_day
FROM (SELECT *, row_number() OVER (PARTITION BY stat_date ORDER BY trip_cnt DESC, biz_hour) AS rank_in_day
      FROM hourly_trend)
WHERE rank_in_day <= 3

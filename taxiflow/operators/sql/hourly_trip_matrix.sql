-- Business date x hour matrix of trips.
SELECT stat_date,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 0), 0) AS h00,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 1), 0) AS h01,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 2), 0) AS h02,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 3), 0) AS h03,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 4), 0) AS h04,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 5), 0) AS h05,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 6), 0) AS h06,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 7), 0) AS h07,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 8), 0) AS h08,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 9), 0) AS h09,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 10), 0) AS h10,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 11), 0) AS h11,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 12), 0) AS h12,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 13), 0) AS h13,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 14), 0) AS h14,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 15), 0) AS h15,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 16), 0) AS h16,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 17), 0) AS h17,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 18), 0) AS h18,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 19), 0) AS h19,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 20), 0) AS h20,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 21), 0) AS h21,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 22), 0) AS h22,
       coalesce(sum(trip_cnt) FILTER (WHERE biz_hour = 23), 0) AS h23
FROM hourly_trend GROUP BY stat_date

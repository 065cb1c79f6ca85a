-- Per day: mean road measures, share of complex trips by global p75 thresholds, the day's own p75s.
SELECT d.stat_date, avg(unique_road_cnt) AS avg_unique_road_cnt, avg(road_repeat_ratio) AS avg_road_repeat_ratio,
       avg(forward_edge_ratio) AS avg_forward_edge_ratio,
       count(*) FILTER (WHERE unique_road_cnt >= g.tu OR road_repeat_ratio >= g.tr) / count(*) AS complex_trip_ratio,
       quantile_cont(CAST(unique_road_cnt AS DOUBLE), 0.75) AS p75_unique_road_cnt,
       quantile_cont(road_repeat_ratio, 0.75) AS p75_road_repeat_ratio,
       any_value(g.tu) AS complexity_unique_threshold, any_value(g.tr) AS complexity_repeat_threshold
FROM trip_profile d,
     (SELECT quantile_cont(CAST(unique_road_cnt AS DOUBLE), 0.75) AS tu, quantile_cont(road_repeat_ratio, 0.75) AS tr
      FROM trip_profile) g
GROUP BY d.stat_date

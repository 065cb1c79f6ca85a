-- Per day and period: trips, share of the day and plain means of trip measures.
SELECT *, trip_cnt / sum(trip_cnt) OVER (PARTITION BY stat_date) AS trip_ratio_in_day
FROM (
  SELECT stat_date, time_period_type, count(*) AS trip_cnt, avg(trip_distance_km) AS avg_trip_distance_km,
         avg(trip_duration_min) AS avg_trip_duration_min, avg(avg_speed_kmh) AS avg_speed_kmh,
         avg(unique_road_cnt) AS avg_unique_road_cnt, avg(road_repeat_ratio) AS avg_road_repeat_ratio,
         avg(forward_edge_ratio) AS avg_forward_edge_ratio
  FROM trip_profile GROUP BY stat_date, time_period_type
)

-- Per day, trips in each distance level.
SELECT stat_date,
       coalesce(sum(trip_cnt) FILTER (WHERE trip_distance_level = 'short'), 0) AS short,
       coalesce(sum(trip_cnt) FILTER (WHERE trip_distance_level = 'medium'), 0) AS medium,
       coalesce(sum(trip_cnt) FILTER (WHERE trip_distance_level = 'long'), 0) AS long,
       coalesce(sum(trip_cnt) FILTER (WHERE trip_distance_level = 'extra_long'), 0) AS extra_long
FROM trip_structure_daily GROUP BY stat_date

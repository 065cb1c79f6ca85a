-- Per day, trips in each speed level including unknown.
SELECT stat_date,
       coalesce(sum(trip_cnt) FILTER (WHERE trip_speed_level = 'slow'), 0) AS slow,
       coalesce(sum(trip_cnt) FILTER (WHERE trip_speed_level = 'normal'), 0) AS normal,
       coalesce(sum(trip_cnt) FILTER (WHERE trip_speed_level = 'fast'), 0) AS fast,
       coalesce(sum(trip_cnt) FILTER (WHERE trip_speed_level = 'very_fast'), 0) AS very_fast,
       coalesce(sum(trip_cnt) FILTER (WHERE trip_speed_level = 'unknown'), 0) AS unknown
FROM trip_structure_daily GROUP BY stat_date

-- Trips over all days by distance level (rows) and duration level (columns), always four by four.
SELECT l.level AS trip_distance_level,
       coalesce(sum(s.trip_cnt) FILTER (WHERE s.trip_duration_level = 'short'), 0) AS short,
       coalesce(sum(s.trip_cnt) FILTER (WHERE s.trip_duration_level = 'medium'), 0) AS medium,
       coalesce(sum(s.trip_cnt) FILTER (WHERE s.trip_duration_level = 'long'), 0) AS long,
       coalesce(sum(s.trip_cnt) FILTER (WHERE s.trip_duration_level = 'extra_long'), 0) AS extra_long
FROM (VALUES ('short'), ('medium'), ('long'), ('extra_long')) l(level)
LEFT JOIN trip_structure_daily s ON s.trip_distance_level = l.level
GROUP BY l.level

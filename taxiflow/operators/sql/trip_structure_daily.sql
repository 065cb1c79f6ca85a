-- Trips and share of the day per observed distance x duration x speed level.
SELECT *, trip_cnt / sum(trip_cnt) OVER (PARTITION BY stat_date) AS trip_ratio
FROM (
  SELECT stat_date, trip_distance_level, trip_duration_level, coalesce(trip_speed_level, 'unknown') AS trip_speed_level,
         count(*) AS trip_cnt
  FROM trip_profile GROUP BY ALL
)

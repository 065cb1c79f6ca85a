-- Distribution of GPS points and matched segments per trip.
SELECT 'point_count' AS measure, count(*) AS trip_cnt, CAST(min(point_count) AS DOUBLE) AS min_value,
       quantile_cont(CAST(point_count AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(point_count AS DOUBLE), 0.95) AS p95,
       CAST(max(point_count) AS DOUBLE) AS max_value, avg(point_count) AS mean_value
FROM trips_clean
UNION ALL
SELECT 'matched_segment_count', count(*), min(matched_segment_count), quantile_cont(CAST(matched_segment_count AS DOUBLE), 0.5),
       quantile_cont(CAST(matched_segment_count AS DOUBLE), 0.95), max(matched_segment_count), avg(matched_segment_count)
FROM trips_clean

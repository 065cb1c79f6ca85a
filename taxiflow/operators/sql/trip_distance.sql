-- Sum of plausible haversine steps between adjacent GPS positions of each trip.
SELECT trip_id, sum(step) AS trip_distance_km
FROM (
  SELECT p.trip_id,
         CASE WHEN p.point_is_valid AND q.point_is_valid AND p.tms - q.tms > 0 AND p.tms - q.tms <= 180
                   AND d / ((p.tms - q.tms) / 3600.0) <= 100 THEN d ELSE 0.0 END AS step
  FROM gps_points_clean p
  LEFT JOIN (SELECT trip_id, point_index, lon, lat, tms, point_is_valid FROM gps_points_clean) q
    ON q.trip_id = p.trip_id AND q.point_index = p.point_index - 1,
  LATERAL (SELECT 2 * 6371.0 * asin(sqrt(
             pow(sin((radians(p.lat) - radians(q.lat)) / 2), 2)
             + cos(radians(q.lat)) * cos(radians(p.lat)) * pow(sin((radians(p.lon) - radians(q.lon)) / 2), 2))) AS d)
)
GROUP BY trip_id

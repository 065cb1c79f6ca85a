-- First / last non-NULL longitude and latitude of each trip's GPS rows, each on its own.
SELECT trip_id,
       arg_min(lon, point_index) FILTER (WHERE lon IS NOT NULL) AS pickup_lon,
       arg_min(lat, point_index) FILTER (WHERE lat IS NOT NULL) AS pickup_lat,
       arg_max(lon, point_index) FILTER (WHERE lon IS NOT NULL) AS dropoff_lon,
       arg_max(lat, point_index) FILTER (WHERE lat IS NOT NULL) AS dropoff_lat
FROM gps_points_clean GROUP BY trip_id

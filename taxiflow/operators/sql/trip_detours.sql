-- Each trip against the median distance of the others between the same cells.
WITH usable AS (
  SELECT trip_id, p.devid, p.stat_date, trip_distance_km, floor(pickup_lon / 0.01) AS ax, floor(pickup_lat / 0.01) AS ay,
         floor(dropoff_lon / 0.01) AS bx, floor(dropoff_lat / 0.01) AS by,
         2 * 6371.0 * asin(sqrt(pow(sin(radians(dropoff_lat - pickup_lat) / 2), 2)
           + cos(radians(pickup_lat)) * cos(radians(dropoff_lat)) * pow(sin(radians(dropoff_lon - pickup_lon) / 2), 2))) AS direct_distance_km
  FROM trip_profile p JOIN trip_endpoints USING (trip_id) JOIN trips_clean USING (trip_id)
  WHERE is_valid_trip AND trip_distance_km > 0 AND pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL AND dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL
)
SELECT a.trip_id, a.devid, a.stat_date, a.trip_distance_km, a.direct_distance_km, count(b.trip_id) AS peer_trip_cnt,
       median(b.trip_distance_km) AS usual_distance_km, a.trip_distance_km / median(b.trip_distance_km) AS detour_ratio
FROM usable a LEFT JOIN usable b ON a.ax = b.ax AND a.ay = b.ay AND a.bx = b.bx AND a.by = b.by AND a.trip_id <> b.trip_id
GROUP BY a.trip_id, a.devid, a.stat_date, a.trip_distance_km, a.direct_distance_km

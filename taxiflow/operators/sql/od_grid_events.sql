-- A pickup and a dropoff event per trip in 0.01-degree cells; an end without coordinates is dropped.
SELECT e.trip_id, 'pickup' AS event_type, b.devid, b.stat_date,
       CAST(floor(e.pickup_lon / 0.01::DOUBLE) AS BIGINT) AS grid_x, CAST(floor(e.pickup_lat / 0.01::DOUBLE) AS BIGINT) AS grid_y,
       b.night_trip_flag, b.peak_trip_flag
FROM trip_endpoints e JOIN trip_business_time b ON b.trip_id = e.trip_id
WHERE e.pickup_lon IS NOT NULL AND e.pickup_lat IS NOT NULL
UNION ALL
SELECT e.trip_id, 'dropoff', b.devid, b.stat_date,
       CAST(floor(e.dropoff_lon / 0.01::DOUBLE) AS BIGINT), CAST(floor(e.dropoff_lat / 0.01::DOUBLE) AS BIGINT),
       b.night_trip_flag, b.peak_trip_flag
FROM trip_endpoints e JOIN trip_business_time b ON b.trip_id = e.trip_id
WHERE e.dropoff_lon IS NOT NULL AND e.dropoff_lat IS NOT NULL

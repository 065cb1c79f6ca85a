-- Vehicle profile with a global rank by total trips, devid ascending and NULL last on ties.
SELECT *, row_number() OVER (ORDER BY total_trip_cnt DESC, devid ASC NULLS LAST) AS rank_by_total_trip_cnt
FROM vehicle_5d_profile

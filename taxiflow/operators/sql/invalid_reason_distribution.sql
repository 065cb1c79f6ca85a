-- Trips carrying each validity reason.
SELECT reason, count(DISTINCT trip_id) AS trip_cnt
FROM (SELECT trip_id, unnest(string_split(invalid_reason, ';')) AS reason FROM trips_clean WHERE invalid_reason IS NOT NULL)
GROUP BY reason

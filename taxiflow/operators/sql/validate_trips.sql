-- Ordered validity reasons of each trip.
SELECT trip_id, len(trip_reasons) = 0 AS is_valid_trip,
       CASE WHEN len(trip_reasons) > 0 THEN array_to_string(trip_reasons, ';') END AS invalid_reason
FROM _trip_checks

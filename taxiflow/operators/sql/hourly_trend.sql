-- Every time slot with its share of the day's trips.
SELECT *, CASE WHEN sum(trip_cnt) OVER (PARTITION BY stat_date) = 0 THEN 0.0
               ELSE trip_cnt / sum(trip_cnt) OVER (PARTITION BY stat_date) END AS trip_share_in_day
FROM time_slot_profile

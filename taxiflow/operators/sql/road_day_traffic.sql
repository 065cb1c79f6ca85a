-- Per road and business day: passes, vehicles, trips and period passes.
SELECT road_id, stat_date, count(*) AS pass_cnt, count(DISTINCT devid) AS vehicle_cnt,
       count(DISTINCT trip_id) AS trip_cnt,
       count(*) FILTER (WHERE morning_peak_trip_flag) AS morning_peak_pass_cnt,
       count(*) FILTER (WHERE evening_peak_trip_flag) AS evening_peak_pass_cnt,
       count(*) FILTER (WHERE night_trip_flag) AS night_pass_cnt
FROM road_passes GROUP BY road_id, stat_date

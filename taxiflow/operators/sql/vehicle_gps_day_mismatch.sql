-- Trips and vehicles of each daily file whose GPS start lies on another UTC date.
WITH dated AS (
  SELECT source_file, devid, strptime(regexp_extract(source_file, 'trips_(\d{6})', 1), '%y%m%d')::DATE AS stat_date,
         DATE '1970-01-01' + CAST(floor(gps_start_ts / 86400) AS INTEGER) AS gps_day
  FROM trips_clean
)
SELECT source_file, stat_date, count(*) AS trip_cnt, count(*) FILTER (gps_day <> stat_date) AS mismatch_trip_cnt,
       count(DISTINCT devid) FILTER (gps_day <> stat_date) AS mismatch_vehicle_cnt,
       count(*) FILTER (gps_day <> stat_date) / count(*) AS mismatch_ratio
FROM dated GROUP BY ALL

-- Positions at full minutes, on a point or between two near ones.
WITH points AS (
  SELECT trip_id, tms, first(lon ORDER BY point_index) AS lon, first(lat ORDER BY point_index) AS lat
  FROM gps_points_clean WHERE point_is_valid GROUP BY trip_id, tms
), pairs AS (
  SELECT *, lead(tms) OVER w AS t2, lead(lon) OVER w AS lon2, lead(lat) OVER w AS lat2
  FROM points WINDOW w AS (PARTITION BY trip_id ORDER BY tms)
), minutes AS (
  SELECT trip_id, tms AS minute, lon, lat FROM points WHERE tms % 60 = 0
  UNION ALL
  SELECT trip_id, m * 60, lon + (lon2 - lon) * (m * 60 - tms) / (t2 - tms), lat + (lat2 - lat) * (m * 60 - tms) / (t2 - tms)
  FROM (SELECT *, unnest(range(tms // 60 - 1, t2 // 60 + 2)) AS m FROM pairs WHERE t2 - tms <= 180)
  WHERE m * 60 > tms AND m * 60 < t2
)
SELECT trip_id, make_timestamp((minute - 28800) * 1000000) AS biz_minute, stat_date, devid, lon, lat
FROM minutes JOIN trip_business_time USING (trip_id)

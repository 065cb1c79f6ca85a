-- Runs of points near their first one, taken in order; a run of a minute or more is a stop.
WITH RECURSIVE points AS (
  SELECT trip_id, tms, lon, lat, row_number() OVER (PARTITION BY trip_id ORDER BY tms) AS i
  FROM (SELECT * FROM gps_points_clean WHERE point_is_valid
        QUALIFY row_number() OVER (PARTITION BY trip_id, tms ORDER BY point_index) = 1)
), steps AS (
  SELECT *, coalesce(tms - lag(tms) OVER (PARTITION BY trip_id ORDER BY i) > 180, false) AS gap FROM points
), runs AS (
  SELECT a.trip_id, a.i, coalesce(min(b.i) FILTER (WHERE b.gap OR
           2 * 6371.0 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
             + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) > 0.1),
         max(b.i) + 1, a.i + 1) AS after
  FROM steps a LEFT JOIN steps b ON a.trip_id = b.trip_id AND b.i > a.i
  GROUP BY a.trip_id, a.i
), timed AS (
  SELECT r.*, z.tms - a.tms AS duration_s
  FROM runs r JOIN steps a ON a.trip_id = r.trip_id AND a.i = r.i JOIN steps z ON z.trip_id = r.trip_id AND z.i = r.after - 1
), search AS (
  SELECT * FROM timed WHERE i = 1
  UNION ALL
  SELECT t.* FROM search s JOIN timed t
    ON t.trip_id = s.trip_id AND t.i = CASE WHEN s.duration_s >= 60 THEN s.after ELSE s.i + 1 END
)
SELECT s.trip_id, CAST(row_number() OVER (PARTITION BY s.trip_id ORDER BY s.i) - 1 AS INTEGER) AS stop_index, stat_date, devid,
       make_timestamp((min(tms) - 28800) * 1000000) AS biz_start_time, duration_s, count(*) AS point_cnt, avg(lon) AS lon, avg(lat) AS lat
FROM search s JOIN steps p ON p.trip_id = s.trip_id AND p.i >= s.i AND p.i < s.after
JOIN trip_business_time b ON b.trip_id = s.trip_id
WHERE duration_s >= 60
GROUP BY s.trip_id, s.i, stat_date, devid, duration_s

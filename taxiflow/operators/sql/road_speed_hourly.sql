-- Speeds of steps between adjacent segments on one road.
WITH lines AS (
  SELECT *, regexp_extract_all(route_geom_wkt, '[-+0-9.eE]+\s+[-+0-9.eE]+') AS pairs
  FROM matched_segments_clean
), steps AS (
  SELECT b.road_id, b.source_file, b.devid, b.match_ts, (b.match_ts - a.match_ts) / 3600 AS hours,
         CASE WHEN regexp_full_match(b.route_geom_wkt, '\s*linestring\s*\([-+0-9.eE,\s]+\)\s*', 'i') AND len(b.pairs) > 1 THEN
           list_sum(list_transform(range(1, len(b.pairs)), lambda i: 2 * 6371.0 * asin(sqrt(
             power(sin(radians(regexp_extract(b.pairs[i + 1], '\S+$')::DOUBLE - regexp_extract(b.pairs[i], '\S+$')::DOUBLE) / 2), 2)
             + cos(radians(regexp_extract(b.pairs[i], '\S+$')::DOUBLE)) * cos(radians(regexp_extract(b.pairs[i + 1], '\S+$')::DOUBLE))
               * power(sin(radians(regexp_extract(b.pairs[i + 1], '^\S+')::DOUBLE - regexp_extract(b.pairs[i], '^\S+')::DOUBLE) / 2), 2)
           )))) END AS km
  FROM lines a JOIN lines b ON a.trip_id = b.trip_id AND a.segment_index + 1 = b.segment_index AND a.road_id = b.road_id
  WHERE a.segment_is_valid AND b.segment_is_valid AND b.match_ts - a.match_ts BETWEEN 1 AND 180
), counted AS (
  SELECT *, strptime(regexp_extract(source_file, 'trips_([0-9]{6})', 1), '%y%m%d')::DATE AS stat_date,
         CAST((match_ts + 28800) // 3600 % 24 AS INTEGER) AS biz_hour
  FROM steps WHERE km / hours <= 100
), usual AS (
  SELECT road_id, sum(km) / sum(hours) AS speed FROM counted GROUP BY road_id
)
SELECT road_id, stat_date, biz_hour, count(*) AS step_cnt, count(DISTINCT devid) AS vehicle_cnt,
       sum(km) / sum(hours) AS avg_speed_kmh, sum(km) / sum(hours) / nullif(any_value(speed), 0) AS relative_speed
FROM counted JOIN usual USING (road_id)
GROUP BY road_id, stat_date, biz_hour

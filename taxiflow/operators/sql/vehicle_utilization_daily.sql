-- Vehicle-days: trips merged into unbroken stretches, and the gaps between them.
WITH trips AS (
  SELECT devid, stat_date, biz_start_time AS a, biz_end_time AS b FROM trip_business_time
  WHERE devid IS NOT NULL AND biz_end_time > biz_start_time
), marked AS (
  SELECT *, max(b) OVER (PARTITION BY devid, stat_date ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
  FROM trips
), stretches AS (
  SELECT devid, stat_date, count(*) AS n, min(a) AS a, max(b) AS b,
         sum(CASE WHEN busy_until IS NULL OR b > busy_until
                  THEN epoch(b) - epoch(greatest(a, ifnull(busy_until, a))) ELSE 0 END) AS busy,
         count(*) FILTER (WHERE a > busy_until) AS gaps,
         max(CASE WHEN a > busy_until THEN epoch(a) - epoch(busy_until) ELSE 0 END) AS longest
  FROM marked GROUP BY devid, stat_date
), parallel AS (
  SELECT devid, stat_date, max(n) AS most FROM (
    SELECT x.devid, x.stat_date, x.a, count(*) AS n
    FROM (SELECT DISTINCT devid, stat_date, a FROM trips) x JOIN trips y
      ON x.devid = y.devid AND x.stat_date = y.stat_date AND y.a <= x.a AND y.b > x.a
    GROUP BY x.devid, x.stat_date, x.a)
  GROUP BY devid, stat_date
)
SELECT devid, stat_date, n AS trip_cnt, a AS first_start_time, b AS last_end_time, (epoch(b) - epoch(a)) / 60 AS span_min,
       busy / 60 AS on_trip_min, (epoch(b) - epoch(a) - busy) / 60 AS idle_min, busy / (epoch(b) - epoch(a)) AS utilization_ratio,
       gaps AS idle_gap_cnt, longest / 60 AS longest_idle_min, most AS max_parallel_trips
FROM stretches JOIN parallel USING (devid, stat_date)

-- Orders, freed vehicles and their waits for the next order, per demand area and hour.
WITH placed AS (
  SELECT trip_id, event_type, area_id FROM od_grid_events JOIN demand_areas ON grid_id = grid_x || '_' || grid_y
), usable AS (
  SELECT t.*, p.area_id AS pickup_area, d.area_id AS dropoff_area
  FROM trip_business_time t
  LEFT JOIN placed p ON p.trip_id = t.trip_id AND p.event_type = 'pickup'
  LEFT JOIN placed d ON d.trip_id = t.trip_id AND d.event_type = 'dropoff'
  WHERE biz_end_time > biz_start_time
), following AS (
  SELECT a.trip_id, first({'start': b.biz_start_time, 'area': b.pickup_area} ORDER BY b.biz_start_time, b.trip_id) AS next
  FROM usable a JOIN usable b ON a.devid = b.devid AND a.stat_date = b.stat_date AND b.biz_start_time >= a.biz_end_time
  GROUP BY a.trip_id
), events AS (
  SELECT pickup_area AS area_id, stat_date, biz_start_hour AS biz_hour, 1 AS ordered, 0 AS freed, NULL AS wait, NULL AS same FROM usable
  UNION ALL
  SELECT dropoff_area, stat_date, biz_end_hour, 0, 1, epoch(next.start - biz_end_time) / 60,
         CASE WHEN next IS NOT NULL THEN CAST(coalesce(next.area = dropoff_area, false) AS INTEGER) END
  FROM usable LEFT JOIN following USING (trip_id)
)
SELECT area_id, stat_date, biz_hour, CAST(sum(ordered) AS BIGINT) AS order_cnt, CAST(sum(freed) AS BIGINT) AS freed_cnt,
       CAST(sum(freed) - sum(ordered) AS BIGINT) AS balance_cnt, count(wait) AS next_order_cnt, avg(wait) AS avg_wait_min, avg(same) AS same_area_ratio
FROM events WHERE area_id IS NOT NULL
GROUP BY area_id, stat_date, biz_hour

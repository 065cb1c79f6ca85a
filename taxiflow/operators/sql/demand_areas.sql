-- Map cells by the peak that steps to the busiest neighbour end at.
WITH RECURSIVE cells AS (
  SELECT grid_x, grid_y, count(*) AS n FROM od_grid_events GROUP BY grid_x, grid_y
), steps AS (
  SELECT a.grid_x, a.grid_y, first({'x': b.grid_x, 'y': b.grid_y} ORDER BY b.n DESC, b.grid_x, b.grid_y) AS up
  FROM cells a JOIN cells b ON abs(a.grid_x - b.grid_x) <= 1 AND abs(a.grid_y - b.grid_y) <= 1
  GROUP BY a.grid_x, a.grid_y
), walk AS (
  SELECT grid_x, grid_y, up FROM steps
  UNION
  SELECT w.grid_x, w.grid_y, s.up FROM walk w JOIN steps s ON s.grid_x = w.up.x AND s.grid_y = w.up.y
), peaks AS (
  SELECT w.grid_x, w.grid_y, w.up.x || '_' || w.up.y AS area_id
  FROM walk w JOIN steps s ON s.grid_x = w.up.x AND s.grid_y = w.up.y AND s.up = w.up
)
SELECT grid_x || '_' || grid_y AS grid_id, n AS total_od_trip_cnt, area_id, count(*) OVER (PARTITION BY area_id) AS area_cell_cnt,
       CAST(sum(n) OVER (PARTITION BY area_id) AS BIGINT) AS area_od_trip_cnt
FROM peaks JOIN cells USING (grid_x, grid_y)

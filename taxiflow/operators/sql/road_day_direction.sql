-- Per road and business day: route edges headed exactly forward / backward.
SELECT route_road_id AS road_id, stat_date,
       count(*) FILTER (WHERE route_heading = 'forward') AS forward_edge_cnt,
       count(*) FILTER (WHERE route_heading = 'backward') AS backward_edge_cnt
FROM directed_edges GROUP BY route_road_id, stat_date

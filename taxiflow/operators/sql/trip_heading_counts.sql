-- Valid route edges headed exactly forward / backward per trip.
SELECT trip_id, count(*) FILTER (WHERE route_heading = 'forward') AS forward_edge_cnt,
       count(*) FILTER (WHERE route_heading = 'backward') AS backward_edge_cnt
FROM route_edges_clean WHERE route_edge_is_valid GROUP BY trip_id

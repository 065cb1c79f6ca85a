-- Valid route edges with a road id and their trip's business date.
SELECT e.trip_id, e.route_index, e.route_road_id, e.route_heading, b.stat_date
FROM route_edges_clean e JOIN trip_business_time b ON b.trip_id = e.trip_id
WHERE e.route_edge_is_valid AND e.route_road_id IS NOT NULL

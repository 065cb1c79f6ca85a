-- Geometry string of every matched segment by the count rule.
SELECT trip_id, CAST(i AS INTEGER) AS segment_index,
       CASE WHEN geom_offset IS NOT NULL AND i - geom_offset >= 0
            THEN nullif(route_geom[i - geom_offset + 1], '') END AS route_geom_wkt,
       geom_mismatch
FROM _trip_checks, unnest(range(0, n_matched)) AS p(i)

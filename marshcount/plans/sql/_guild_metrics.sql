SELECT r.wetland_buffer_id, r.metric, CAST(r.richness AS DOUBLE) AS richness, a.count
FROM richness r
JOIN (SELECT objectid FROM wetland_buffers) s ON s.objectid = r.wetland_buffer_id
LEFT JOIN abundance a ON a.wetland_buffer_id = r.wetland_buffer_id AND a.metric = r.metric

SELECT p.group_id, w.objectid AS wetland_id, b.wetland_buffer_id, p.first_event, w.feature_order AS wetland_order
FROM points p
LEFT JOIN wetland_hits w ON w.group_id IS NOT DISTINCT FROM p.group_id
LEFT JOIN buffer_first b ON b.group_id IS NOT DISTINCT FROM p.group_id

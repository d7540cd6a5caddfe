SELECT p.group_id, w.objectid AS wetland_id, b.wetland_buffer_id, p.first_event
FROM points p
LEFT JOIN (SELECT group_id, arg_min(objectid, feature_order) AS objectid FROM wetland_hits GROUP BY group_id) w
  ON w.group_id IS NOT DISTINCT FROM p.group_id
LEFT JOIN buffer_first b ON b.group_id IS NOT DISTINCT FROM p.group_id

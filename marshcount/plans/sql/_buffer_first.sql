SELECT group_id, arg_min(objectid, feature_order) AS wetland_buffer_id FROM buffer_hits GROUP BY group_id

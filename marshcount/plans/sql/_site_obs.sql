SELECT c.*, t.wetland_id, t.wetland_buffer_id
FROM clean c JOIN tags t ON c.group_id IS NOT DISTINCT FROM t.group_id
WHERE t.wetland_buffer_id IS NOT NULL

SELECT c.wetland_buffer_id, c.common_name, CAST(c.lists AS DOUBLE) / n.n AS freq
FROM (SELECT wetland_buffer_id, common_name, COUNT(DISTINCT group_id) + MAX(CASE WHEN group_id IS NULL THEN 1 ELSE 0 END) AS lists
      FROM cr GROUP BY wetland_buffer_id, common_name) c
JOIN site_n n ON c.wetland_buffer_id = n.wetland_buffer_id

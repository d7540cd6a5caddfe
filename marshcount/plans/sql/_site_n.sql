SELECT wetland_buffer_id, CAST(COUNT(DISTINCT group_id) + MAX(CASE WHEN group_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n
FROM cr GROUP BY wetland_buffer_id

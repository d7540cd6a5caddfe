SELECT group_id,
  CAST(COUNT(DISTINCT common_name) + MAX(CASE WHEN common_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_sp
FROM keyed GROUP BY group_id

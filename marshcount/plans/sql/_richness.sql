SELECT wetland_buffer_id, metric,
  CAST(COUNT(DISTINCT common_name) + MAX(CASE WHEN common_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS richness
FROM labelled
WHERE year > 2014 AND (category IN ('species', 'issf') OR common_name = 'Rock Pigeon')
GROUP BY wetland_buffer_id, metric

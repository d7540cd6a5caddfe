SELECT group_id, common_name,
  min(src_order) AS src_order,
  first(wetland_buffer_id ORDER BY src_order) AS wetland_buffer_id,
  first(observation_count ORDER BY src_order) AS observation_count,
  first(count_value ORDER BY src_order) AS count_value
FROM (SELECT *, TRY_CAST(observation_count AS DOUBLE) AS count_value FROM cr
      WHERE observation_count IS NOT NULL AND observation_count <> 'X')
GROUP BY group_id, common_name

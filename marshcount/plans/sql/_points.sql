SELECT group_id,
  first(longitude ORDER BY src_order) AS longitude,
  first(latitude ORDER BY src_order) AS latitude,
  first(sampling_event_identifier ORDER BY src_order) AS first_event
FROM clean GROUP BY group_id

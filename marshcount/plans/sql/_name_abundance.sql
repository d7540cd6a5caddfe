SELECT wetland_buffer_id, common_name,
  CASE WHEN count(*) = count(count_value) THEN CAST(round_even(avg(count_value), 0) AS DOUBLE) END AS count
FROM first_numeric GROUP BY wetland_buffer_id, common_name

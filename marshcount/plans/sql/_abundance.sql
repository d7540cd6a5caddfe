SELECT wetland_buffer_id, metric,
  CASE WHEN count(*) = count(total) THEN CAST(round_even(avg(total), 0) AS DOUBLE) END AS count
FROM totals GROUP BY wetland_buffer_id, metric

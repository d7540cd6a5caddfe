-- uses: export, keyed, list_lengths, clean
, counted AS (
  SELECT src_order, group_id, common_name, month, TRY_CAST(observation_count AS DOUBLE) AS count_value
  FROM clean
  WHERE common_name IS NOT NULL AND month IS NOT NULL AND TRY_CAST(observation_count AS DOUBLE) > 0 AND isfinite(TRY_CAST(observation_count AS DOUBLE))
), ranked AS (
  SELECT *, COUNT(*) OVER (PARTITION BY common_name, month ORDER BY count_value) AS not_above,
    COUNT(*) OVER (PARTITION BY common_name, month) AS all_rows
  FROM counted
), usual AS (
  SELECT common_name, month, MIN(count_value) AS usual_count FROM ranked
  WHERE not_above * 100 >= all_rows * 95 AND all_rows >= 20
  GROUP BY common_name, month
)
SELECT c.src_order, c.group_id, c.common_name, c.month, c.count_value, u.usual_count
FROM counted c JOIN usual u USING (common_name, month)
WHERE c.count_value > 10 * u.usual_count

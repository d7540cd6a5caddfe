-- uses: export
, versions AS (
  SELECT src_order,
    CASE WHEN global_unique_identifier IN ('', ' ', 'NA') THEN NULL ELSE global_unique_identifier END AS global_unique_identifier,
    CAST(try_strptime(last_edited_date, '%Y-%m-%d') AS DATE) AS last_edited_date
  FROM sightings
), latest AS (
  SELECT *, COUNT(*) OVER (PARTITION BY global_unique_identifier) AS versions FROM versions
  WHERE global_unique_identifier IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY global_unique_identifier ORDER BY last_edited_date DESC NULLS LAST, src_order DESC) = 1
  UNION ALL
  SELECT *, 1 FROM versions WHERE global_unique_identifier IS NULL
)
SELECT l.src_order, l.global_unique_identifier, l.last_edited_date, l.versions, e.* EXCLUDE (src_order)
FROM latest l JOIN export e USING (src_order)

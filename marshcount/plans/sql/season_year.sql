-- uses: export
SELECT src_order, CAST(CASE WHEN month(d) >= 6 THEN year(d) ELSE year(d) - 1 END AS INTEGER) AS year FROM (SELECT src_order, CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) AS d FROM export)

-- uses: export
SELECT src_order, CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS cyear FROM (SELECT src_order, CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) AS d FROM export)

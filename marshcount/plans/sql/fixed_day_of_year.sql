-- uses: export
SELECT src_order, CAST(day(d) + [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334][month(d)] AS INTEGER) AS day FROM (SELECT src_order, CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) AS d FROM export)

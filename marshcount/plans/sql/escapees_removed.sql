-- uses: export
SELECT src_order, exotic_code FROM export WHERE NOT COALESCE(exotic_code = 'X', FALSE)

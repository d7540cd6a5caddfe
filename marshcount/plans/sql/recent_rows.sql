-- uses: export, keyed, list_lengths, clean
SELECT src_order, year, cyear, month FROM clean WHERE year > 2014

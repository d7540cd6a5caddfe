-- uses: export, keyed, list_lengths, clean
SELECT src_order, category, common_name FROM clean WHERE category IN ('species', 'issf') OR common_name = 'Rock Pigeon'

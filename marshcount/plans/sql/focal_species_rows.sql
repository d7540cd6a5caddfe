-- uses: export, keyed, list_lengths, clean, focal
SELECT c.src_order, c.common_name AS metric FROM clean c JOIN focal f ON c.common_name = f.metric

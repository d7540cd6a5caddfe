-- uses: export, keyed, list_lengths
SELECT group_id, no_sp FROM list_lengths

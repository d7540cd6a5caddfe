-- uses: export, keyed, list_lengths, clean
SELECT src_order, group_id, all_species_reported FROM clean WHERE all_species_reported = 1

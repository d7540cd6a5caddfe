SELECT common_name, taxon_order, migratory_status, one_percent_estimate FROM bird_taxa

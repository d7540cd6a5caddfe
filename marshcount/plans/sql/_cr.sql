SELECT * FROM site_obs WHERE all_species_reported = 1 AND year > 2014

SELECT s.*, t.taxon_order, t.migratory_status, t.one_percent_estimate FROM site_obs s LEFT JOIN taxonomy t ON s.common_name = t.common_name

-- uses: export, keyed, list_lengths, clean, points, wetland_edges, buffer_edges, wetland_hits, buffer_hits, buffer_first, tags, site_obs, taxonomy, with_tax
SELECT src_order, wetland_id, common_name, taxon_order, migratory_status, one_percent_estimate FROM with_tax

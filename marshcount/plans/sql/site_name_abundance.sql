-- uses: export, keyed, list_lengths, clean, points, wetland_edges, buffer_edges, wetland_hits, buffer_hits, buffer_first, tags, site_obs, cr, first_numeric, name_abundance
SELECT * FROM name_abundance

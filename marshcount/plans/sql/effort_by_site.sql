-- uses: export, keyed, list_lengths, clean, points, wetland_edges, buffer_edges, wetland_hits, buffer_hits, buffer_first, tags, site_obs, cr, site_n
SELECT wetland_buffer_id, n FROM site_n

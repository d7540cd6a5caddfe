-- uses: export, keyed, list_lengths, clean, points, wetland_edges, buffer_edges, wetland_hits, buffer_hits, buffer_first, tags, site_obs, cr, site_n
SELECT c.src_order, c.wetland_id, c.wetland_buffer_id, n.n AS lists FROM cr c JOIN site_n n ON c.wetland_buffer_id = n.wetland_buffer_id

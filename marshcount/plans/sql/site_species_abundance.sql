-- uses: export, keyed, list_lengths, clean, points, wetland_edges, buffer_edges, wetland_hits, buffer_hits, buffer_first, tags, site_obs, cr, first_numeric, name_abundance, focal
SELECT q.wetland_buffer_id, q.common_name AS metric, q.count FROM name_abundance q JOIN focal f ON q.common_name = f.metric

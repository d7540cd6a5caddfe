-- uses: export, keyed, list_lengths, clean, points, wetland_edges, buffer_edges, wetland_hits, buffer_hits, buffer_first, tags, site_obs, cr, site_n, name_freq, focal
SELECT q.wetland_buffer_id, q.common_name AS metric, q.freq AS richness FROM name_freq q JOIN focal f ON q.common_name = f.metric

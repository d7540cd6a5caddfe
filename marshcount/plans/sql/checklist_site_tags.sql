-- uses: export, keyed, list_lengths, clean, points, wetland_edges, buffer_edges, wetland_hits, buffer_hits, buffer_first, tags, site_obs
SELECT group_id, wetland_id, wetland_buffer_id FROM tags

-- uses: export, keyed, list_lengths, clean, points, wetland_edges, buffer_edges, wetland_hits, buffer_hits, buffer_first, tags, site_obs, taxonomy, with_tax, labelled, totals
SELECT * FROM totals

-- uses: export, keyed, list_lengths, clean, points, wetland_edges, buffer_edges, wetland_hits, buffer_hits, buffer_first, tags, site_obs, cr
SELECT src_order, wetland_id, (SELECT CAST(COUNT(DISTINCT group_id) AS BIGINT) FROM cr) AS lists FROM cr

-- uses: export, keyed, list_lengths, clean, points, wetland_edges, buffer_edges, wetland_hits, buffer_hits, buffer_first, tags, site_obs, cr
SELECT c.common_name, CAST(c.lists AS DOUBLE) / t.total AS freq FROM (SELECT common_name, COUNT(DISTINCT group_id) AS lists FROM cr GROUP BY common_name) c, (SELECT COUNT(DISTINCT group_id) AS total FROM cr) t

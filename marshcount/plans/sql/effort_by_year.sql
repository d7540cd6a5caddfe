-- uses: export, keyed, list_lengths, clean, points, wetland_edges, buffer_edges, wetland_hits, buffer_hits, buffer_first, tags, site_obs
SELECT year, CAST(COUNT(DISTINCT group_id) + MAX(CASE WHEN group_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n FROM site_obs WHERE all_species_reported = 1 GROUP BY year

-- uses: export, keyed, list_lengths, clean, points, wetland_edges, buffer_edges, wetland_hits, buffer_hits, buffer_first, tags, site_obs
SELECT CAST(row_number() OVER (ORDER BY n DESC, year ASC NULLS LAST) AS BIGINT) AS position, year, n FROM (SELECT year, CAST(COUNT(DISTINCT group_id) AS BIGINT) AS n FROM site_obs WHERE all_species_reported = 1 GROUP BY year)

-- uses: export, keyed, list_lengths, clean, points, wetland_edges, buffer_edges, wetland_hits, buffer_hits, buffer_first, tags, site_obs, taxonomy, with_tax, labelled, cr, richness, totals, abundance, first_numeric, site_n, name_freq, name_abundance, focal, guild_metrics, species_metrics, stacked, selected, report
SELECT * FROM report

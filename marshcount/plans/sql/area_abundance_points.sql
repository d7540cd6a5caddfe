-- uses: export, keyed, list_lengths, clean, points, wetland_edges, buffer_edges, wetland_hits, buffer_hits, buffer_first, tags, site_obs, taxonomy, with_tax, labelled, cr, richness, totals, abundance, first_numeric, site_n, name_freq, name_abundance, focal, guild_metrics, species_metrics, stacked, selected, report
SELECT wetland_buffer_id, metric, area, count, CASE WHEN area > 0 THEN log10(area) END AS log_area, CASE WHEN count > 0 THEN log10(count) END AS log_count FROM report WHERE metric IN ('total', 'shorebirds', 'ducks', 'rallids', 'large waterbirds') AND area IS NOT NULL AND count IS NOT NULL

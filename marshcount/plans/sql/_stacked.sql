SELECT wetland_buffer_id, metric, richness, count FROM guild_metrics
UNION ALL
SELECT wetland_buffer_id, metric, richness, count FROM species_metrics

-- uses: export, keyed, list_lengths, clean, points, wetland_edges, buffer_edges, wetland_hits, buffer_hits, buffer_first, tags, site_obs, tags_first, taxonomy

SELECT wetland_buffer_id, metric, CASE WHEN count(*) = count(total) THEN CAST(round_even(avg(total), 0) AS DOUBLE) END AS count FROM (SELECT wetland_buffer_id, metric, group_id, CASE WHEN count(*) = count(count_value) THEN sum(count_value) END AS total FROM (SELECT x.*, TRY_CAST(x.observation_count AS DOUBLE) AS count_value, g.metric FROM (
  SELECT c.*, t.wetland_buffer_id, tx.taxon_order
  FROM clean c JOIN tags_first t ON c.group_id IS NOT DISTINCT FROM t.group_id
  LEFT JOIN taxonomy tx ON c.common_name = tx.common_name
  WHERE t.wetland_buffer_id IS NOT NULL AND c.sampling_event_identifier IS NOT DISTINCT FROM t.first_event) x
JOIN (VALUES ('total', NULL), ('shorebirds', 'Charadriiformes'), ('ducks', 'Anseriformes'),
             ('rallids', 'Gruiformes'), ('rallids', 'Podicipediformes'),
             ('large waterbirds', 'Phoenicopteriformes'), ('large waterbirds', 'Ciconiiformes'),
             ('large waterbirds', 'Suliformes'), ('large waterbirds', 'Pelecaniformes')) g(metric, ord)
  ON g.ord IS NULL OR g.ord = x.taxon_order
 WHERE x.all_species_reported = 1 AND x.year > 2014
    AND (x.category IN ('species', 'issf') OR x.common_name = 'Rock Pigeon')
    AND x.observation_count IS NOT NULL AND x.observation_count <> 'X')
  GROUP BY wetland_buffer_id, metric, group_id)
GROUP BY wetland_buffer_id, metric

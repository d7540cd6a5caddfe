SELECT wetland_buffer_id, metric, group_id,
  CASE WHEN count(*) = count(count_value) THEN sum(count_value) END AS total
FROM (SELECT *, TRY_CAST(observation_count AS DOUBLE) AS count_value FROM labelled
      WHERE all_species_reported = 1 AND year > 2014
        AND (category IN ('species', 'issf') OR common_name = 'Rock Pigeon')
        AND observation_count IS NOT NULL AND observation_count <> 'X')
GROUP BY wetland_buffer_id, metric, group_id

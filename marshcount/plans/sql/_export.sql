SELECT src_order,
  CASE WHEN category IN ('', ' ', 'NA') THEN NULL ELSE category END AS category,
  CASE WHEN common_name IN ('', ' ', 'NA') THEN NULL ELSE common_name END AS common_name,
  CASE WHEN scientific_name IN ('', ' ', 'NA') THEN NULL ELSE scientific_name END AS scientific_name,
  CASE WHEN observation_count IN ('', ' ', 'NA') THEN NULL ELSE observation_count END AS observation_count,
  CASE WHEN locality_id IN ('', ' ', 'NA') THEN NULL ELSE locality_id END AS locality_id,
  CASE WHEN locality_type IN ('', ' ', 'NA') THEN NULL ELSE locality_type END AS locality_type,
  TRY_CAST(CASE WHEN reviewed IN ('', ' ', 'NA') THEN NULL ELSE reviewed END AS INTEGER) AS reviewed,
  TRY_CAST(CASE WHEN approved IN ('', ' ', 'NA') THEN NULL ELSE approved END AS INTEGER) AS approved,
  CASE WHEN state IN ('', ' ', 'NA') THEN NULL ELSE state END AS state,
  CASE WHEN county IN ('', ' ', 'NA') THEN NULL ELSE county END AS county,
  TRY_CAST(CASE WHEN latitude IN ('', ' ', 'NA') THEN NULL ELSE latitude END AS DOUBLE) AS latitude,
  TRY_CAST(CASE WHEN longitude IN ('', ' ', 'NA') THEN NULL ELSE longitude END AS DOUBLE) AS longitude,
  CASE WHEN observation_date IN ('', ' ', 'NA') THEN NULL ELSE observation_date END AS observation_date,
  CASE WHEN time_observations_started IN ('', ' ', 'NA') THEN NULL ELSE time_observations_started END AS time_observations_started,
  CASE WHEN observer_id IN ('', ' ', 'NA') THEN NULL ELSE observer_id END AS observer_id,
  CASE WHEN protocol_type IN ('', ' ', 'NA') THEN NULL ELSE protocol_type END AS protocol_type,
  TRY_CAST(CASE WHEN duration_minutes IN ('', ' ', 'NA') THEN NULL ELSE duration_minutes END AS INTEGER) AS duration_minutes,
  TRY_CAST(CASE WHEN effort_distance_km IN ('', ' ', 'NA') THEN NULL ELSE effort_distance_km END AS DOUBLE) AS effort_distance_km,
  CASE WHEN exotic_code IN ('', ' ', 'NA') THEN NULL ELSE exotic_code END AS exotic_code,
  TRY_CAST(CASE WHEN number_observers IN ('', ' ', 'NA') THEN NULL ELSE number_observers END AS INTEGER) AS number_observers,
  TRY_CAST(CASE WHEN all_species_reported IN ('', ' ', 'NA') THEN NULL ELSE all_species_reported END AS INTEGER) AS all_species_reported,
  CASE WHEN group_identifier IN ('', ' ', 'NA') THEN NULL ELSE group_identifier END AS group_identifier,
  CASE WHEN sampling_event_identifier IN ('', ' ', 'NA') THEN NULL ELSE sampling_event_identifier END AS sampling_event_identifier
FROM sightings

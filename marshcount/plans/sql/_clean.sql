SELECT k.src_order, k.category, k.common_name, k.scientific_name, k.observation_count, k.locality_id,
  k.locality_type, k.county AS district, k.latitude, k.longitude, k.time_observations_started, k.observer_id,
  k.protocol_type, k.duration_minutes, k.effort_distance_km, k.all_species_reported, k.group_id,
  k.sampling_event_identifier,
  CAST(month(k.obs_date) AS INTEGER) AS month,
  CAST(day(k.obs_date) + [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334][month(k.obs_date)] AS INTEGER) AS day,
  CAST(year(k.obs_date) AS INTEGER) AS cyear,
  CAST(CASE WHEN month(k.obs_date) >= 6 THEN year(k.obs_date) ELSE year(k.obs_date) - 1 END AS INTEGER) AS year,
  l.no_sp
FROM keyed k JOIN list_lengths l ON k.group_id IS NOT DISTINCT FROM l.group_id

-- uses: export, keyed, list_lengths, clean
SELECT group_id, src_order, category, common_name, scientific_name, observation_count, locality_id, locality_type, district, latitude, longitude, time_observations_started, observer_id, protocol_type, duration_minutes, effort_distance_km, all_species_reported, sampling_event_identifier, month, day, cyear, year, no_sp FROM (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY src_order) AS rn FROM clean) WHERE rn = 1

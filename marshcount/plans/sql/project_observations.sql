-- uses: export, keyed
SELECT src_order, category, common_name, scientific_name, observation_count, locality_id, locality_type, county AS district, latitude, longitude, time_observations_started, observer_id, protocol_type, duration_minutes, effort_distance_km, all_species_reported, group_id, sampling_event_identifier FROM keyed

SELECT *, COALESCE(group_identifier, sampling_event_identifier) AS group_id,
  CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) AS obs_date
FROM export
WHERE (reviewed = 0 OR approved = 1) AND NOT COALESCE(exotic_code = 'X', FALSE)

-- uses: export
SELECT src_order, COALESCE(group_identifier, sampling_event_identifier) AS group_id, sampling_event_identifier FROM export

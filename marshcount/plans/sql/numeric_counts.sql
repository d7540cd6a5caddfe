-- uses: export, keyed, list_lengths, clean
SELECT src_order, observation_count, TRY_CAST(observation_count AS DOUBLE) AS count_value FROM clean WHERE observation_count IS NOT NULL AND observation_count <> 'X'

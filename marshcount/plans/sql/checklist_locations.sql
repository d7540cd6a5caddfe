-- uses: export, keyed, list_lengths, clean, points
SELECT group_id, longitude, latitude FROM points

-- uses: export, keyed, list_lengths, clean, points, buffer_edges, buffer_hits, buffer_first
SELECT p.group_id, b.wetland_buffer_id FROM points p LEFT JOIN buffer_first b ON b.group_id IS NOT DISTINCT FROM p.group_id

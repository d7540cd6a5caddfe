-- uses: export, keyed, list_lengths, clean, points, wetland_edges, wetland_hits
SELECT p.group_id, w.objectid AS wetland_id FROM points p LEFT JOIN wetland_hits w ON w.group_id IS NOT DISTINCT FROM p.group_id

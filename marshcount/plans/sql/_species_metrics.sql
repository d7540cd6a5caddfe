SELECT g.wetland_buffer_id, g.metric, fq.freq AS richness, ab.count
FROM (SELECT b.objectid AS wetland_buffer_id, f.metric FROM wetland_buffers b, focal f) g
LEFT JOIN name_freq fq ON fq.wetland_buffer_id = g.wetland_buffer_id AND fq.common_name = g.metric
LEFT JOIN name_abundance ab ON ab.wetland_buffer_id = g.wetland_buffer_id AND ab.common_name = g.metric

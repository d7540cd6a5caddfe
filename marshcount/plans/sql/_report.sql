SELECT m.wetland_buffer_id, m.richness, m.metric, m.count, s.n, b.area, b.perimeter, b.wetbnd_, b.wetbnd_id, b.wetcode, b.wettcode, b.wetname, b.aqveg, b.turbidity, b.areaha, b.wet_level1, b.wet_level2, b.wet_level3, b.tvcode_11, b.sdtname, b.name, b.dtname_new, b.inside_x, b.inside_y, b.lat, b.long, b.buff_dist, b.orig_fid, b.shape_leng, b.shape_area
FROM stacked m
JOIN selected s ON s.wetland_buffer_id = m.wetland_buffer_id
LEFT JOIN wetland_buffers b ON b.objectid = m.wetland_buffer_id
WHERE m.metric IS NOT NULL

-- uses: 
SELECT objectid AS wetland_buffer_id, area, perimeter, wetbnd_, wetbnd_id, wetcode, wettcode, wetname, aqveg, turbidity, areaha, wet_level1, wet_level2, wet_level3, tvcode_11, sdtname, name, dtname_new, inside_x, inside_y, lat, long, buff_dist, orig_fid, shape_leng, shape_area FROM wetland_buffers

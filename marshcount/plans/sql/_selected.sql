SELECT wetland_buffer_id, n FROM site_n WHERE n >= 25

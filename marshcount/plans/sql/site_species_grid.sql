-- uses: focal
SELECT b.objectid AS wetland_buffer_id, f.metric FROM wetland_buffers b, focal f

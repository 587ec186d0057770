SELECT DISTINCT segment_id, segment AS segment_name
FROM keyed_lines

SELECT DISTINCT customer_id, customer_name, segment, segment_id
FROM keyed_lines

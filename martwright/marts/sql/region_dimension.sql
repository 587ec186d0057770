SELECT DISTINCT region AS region_name, region_id
FROM keyed_lines

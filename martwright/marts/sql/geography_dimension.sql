SELECT DISTINCT country, state, city, postal_code, region, geography_id, region_id
FROM keyed_lines

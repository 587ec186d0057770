SELECT DISTINCT sub_category_id, category, category_id, category AS category_name
FROM keyed_lines

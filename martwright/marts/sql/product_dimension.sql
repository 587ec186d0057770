SELECT DISTINCT product_id, product_name, sub_category, category, sub_category_id
FROM keyed_lines

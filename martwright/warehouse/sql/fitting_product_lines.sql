SELECT seq, try_cast(product_id AS BIGINT) AS product_id, product_name, sub_category, category
FROM keyed_lines
WHERE regexp_full_match(product_id, '\d{1,18}')
    AND ifnull(length(product_name), 0) <= 100
    AND ifnull(length(sub_category), 0) <= 50
    AND ifnull(length(category), 0) <= 50

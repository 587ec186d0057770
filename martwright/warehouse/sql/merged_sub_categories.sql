SELECT * FROM dw_sub_categories
UNION ALL
SELECT
    (SELECT coalesce(max(sub_category_id), 0) FROM dw_sub_categories)
        + row_number() OVER (ORDER BY seq),
    sub_category,
    (SELECT coalesce(min(category_id), 0) FROM merged_categories WHERE category_name = category)
FROM (SELECT DISTINCT ON (sub_category) * FROM fitting_product_lines ORDER BY seq)
ANTI JOIN dw_sub_categories ON sub_category = sub_category_name
WHERE sub_category IS NOT NULL

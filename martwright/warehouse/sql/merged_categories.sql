SELECT * FROM dw_categories
UNION ALL
SELECT
    (SELECT coalesce(max(category_id), 0) FROM dw_categories)
        + row_number() OVER (ORDER BY min(seq)),
    category
FROM fitting_product_lines
ANTI JOIN dw_categories ON category = category_name
WHERE category IS NOT NULL
GROUP BY category

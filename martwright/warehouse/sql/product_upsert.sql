WITH incoming AS (
    SELECT
        product_id,
        product_name,
        (
            SELECT coalesce(min(sub_category_id), 0)
            FROM merged_sub_categories WHERE sub_category_name = sub_category
        ) AS sub_category_id
    FROM (SELECT DISTINCT ON (product_id) * FROM fitting_product_lines ORDER BY seq DESC)
), merged AS (
    SELECT
        *,
        if(product_id IN (SELECT product_id FROM dw_products), 'replaced', 'inserted') AS action
    FROM incoming
    UNION ALL
    SELECT *, 'kept' FROM dw_products ANTI JOIN incoming USING (product_id)
)
SELECT product_id, product_name, sub_category_id, sub_category_name, category_name, action
FROM merged
LEFT JOIN (SELECT DISTINCT ON (sub_category_id) * FROM merged_sub_categories ORDER BY ALL)
    USING (sub_category_id)
LEFT JOIN merged_categories USING (category_id)

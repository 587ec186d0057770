WITH orphans (child_table, column_name, parent_table, missing_key) AS (
    SELECT 'dw_customers', 'segment_id', 'dw_segments', segment_id
    FROM dw_customers ANTI JOIN dw_segments USING (segment_id)
    UNION ALL
    SELECT 'dw_sub_categories', 'category_id', 'dw_categories', category_id
    FROM dw_sub_categories ANTI JOIN dw_categories USING (category_id)
    UNION ALL
    SELECT 'dw_geographies', 'region_id', 'dw_regions', region_id
    FROM dw_geographies ANTI JOIN dw_regions USING (region_id)
    UNION ALL
    SELECT 'dw_products', 'sub_category_id', 'dw_sub_categories', sub_category_id
    FROM dw_products ANTI JOIN dw_sub_categories USING (sub_category_id)
    UNION ALL
    SELECT 'dw_sales', 'product_id', 'dw_products', product_id
    FROM dw_sales ANTI JOIN dw_products USING (product_id)
    UNION ALL
    SELECT 'dw_sales', 'customer_id', 'dw_customers', customer_id
    FROM dw_sales ANTI JOIN dw_customers USING (customer_id)
    UNION ALL
    SELECT 'dw_sales', 'date_id', 'dw_dates', date_id
    FROM dw_sales ANTI JOIN dw_dates USING (date_id)
    UNION ALL
    SELECT 'dw_sales', 'geography_id', 'dw_geographies', geography_id
    FROM dw_sales ANTI JOIN dw_geographies USING (geography_id)
)
SELECT *, count(*) AS orphan_rows
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL

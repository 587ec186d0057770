WITH counted (table_name, key_value, row_count, distinct_rows) AS (
    SELECT 'dw_segments', segment_id, count(*), count(DISTINCT t)
    FROM dw_segments AS t GROUP BY segment_id
    UNION ALL
    SELECT 'dw_regions', region_id, count(*), count(DISTINCT t)
    FROM dw_regions AS t GROUP BY region_id
    UNION ALL
    SELECT 'dw_categories', category_id, count(*), count(DISTINCT t)
    FROM dw_categories AS t GROUP BY category_id
    UNION ALL
    SELECT 'dw_dates', date_id, count(*), count(DISTINCT t)
    FROM dw_dates AS t GROUP BY date_id
    UNION ALL
    SELECT 'dw_customers', customer_id, count(*), count(DISTINCT t)
    FROM dw_customers AS t GROUP BY customer_id
    UNION ALL
    SELECT 'dw_sub_categories', sub_category_id, count(*), count(DISTINCT t)
    FROM dw_sub_categories AS t GROUP BY sub_category_id
    UNION ALL
    SELECT 'dw_geographies', geography_id, count(*), count(DISTINCT t)
    FROM dw_geographies AS t GROUP BY geography_id
    UNION ALL
    SELECT 'dw_products', product_id, count(*), count(DISTINCT t)
    FROM dw_products AS t GROUP BY product_id
    UNION ALL
    SELECT 'dw_sales', order_id, count(*), count(DISTINCT t)
    FROM dw_sales AS t GROUP BY order_id
)
SELECT
    table_name, key_value, if(key_value IS NULL, 'null_key', 'duplicate_key') AS problem,
    row_count, distinct_rows
FROM counted
WHERE key_value IS NULL OR row_count > 1

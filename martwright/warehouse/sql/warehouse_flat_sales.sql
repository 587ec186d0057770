WITH
    segments AS (SELECT DISTINCT ON (segment_id) * FROM dw_segments ORDER BY ALL),
    regions AS (SELECT DISTINCT ON (region_id) * FROM dw_regions ORDER BY ALL),
    categories AS (SELECT DISTINCT ON (category_id) * FROM dw_categories ORDER BY ALL),
    dates AS (SELECT DISTINCT ON (date_id) * FROM dw_dates ORDER BY ALL),
    customers AS (SELECT DISTINCT ON (customer_id) * FROM dw_customers ORDER BY ALL),
    sub_categories AS (SELECT DISTINCT ON (sub_category_id) * FROM dw_sub_categories ORDER BY ALL),
    geographies AS (SELECT DISTINCT ON (geography_id) * FROM dw_geographies ORDER BY ALL),
    products AS (SELECT DISTINCT ON (product_id) * FROM dw_products ORDER BY ALL)
SELECT
    order_id, customer_id, customer_name, segment_name, product_id, product_name,
    sub_category_name, category_name, country, state, city, postal_code, region_name,
    order_date, ship_date, sales, quantity, discount, profit
FROM dw_sales
LEFT JOIN products USING (product_id)
LEFT JOIN geographies USING (geography_id)
LEFT JOIN sub_categories USING (sub_category_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN dates USING (date_id)
LEFT JOIN categories USING (category_id)
LEFT JOIN regions USING (region_id)
LEFT JOIN segments USING (segment_id)

-- Every row offered to a warehouse table, with its key and the columns in which it misfits.
WITH tested (table_name, key_text, misfits) AS (
    SELECT 'dw_segments', segment_id::VARCHAR, [
        if(length(segment) > 50, 'segment_name', NULL)
    ]
    FROM keyed_lines GROUP BY segment_id, segment
    UNION ALL
    SELECT 'dw_regions', region_id::VARCHAR, [
        if(length(region) > 50, 'region_name', NULL)
    ]
    FROM keyed_lines GROUP BY region_id, region
    UNION ALL
    SELECT 'dw_categories', category_id::VARCHAR, [
        if(length(category) > 50, 'category_name', NULL)
    ]
    FROM keyed_lines GROUP BY category_id, category
    UNION ALL
    SELECT 'dw_dates', date_id::VARCHAR, []
    FROM keyed_lines GROUP BY date_id, order_date, ship_date
    UNION ALL
    SELECT 'dw_customers', customer_id::VARCHAR, [
        if(regexp_full_match(customer_id, '\d{1,18}'), NULL, 'customer_id'),
        if(length(customer_name) > 100, 'customer_name', NULL)
    ]
    FROM keyed_lines GROUP BY customer_id, customer_name, segment_id
    UNION ALL
    SELECT 'dw_sub_categories', sub_category_id::VARCHAR, [
        if(length(sub_category) > 50, 'sub_category_name', NULL)
    ]
    FROM keyed_lines GROUP BY sub_category_id, sub_category, category_id
    UNION ALL
    SELECT 'dw_geographies', geography_id::VARCHAR, [
        if(length(country) > 50, 'country', NULL),
        if(length(state) > 50, 'state', NULL),
        if(length(city) > 50, 'city', NULL),
        if(length(postal_code) > 20, 'postal_code', NULL)
    ]
    FROM keyed_lines GROUP BY geography_id, country, state, city, postal_code, region_id
    UNION ALL
    SELECT 'dw_products', product_id::VARCHAR, [
        if(regexp_full_match(product_id, '\d{1,18}'), NULL, 'product_id'),
        if(length(product_name) > 100, 'product_name', NULL)
    ]
    FROM keyed_lines GROUP BY product_id, product_name, sub_category_id
    UNION ALL
    SELECT 'dw_sales', order_id, misfits FROM offered_sales
)
SELECT table_name, key_text, list_filter(misfits, lambda name: name IS NOT NULL) AS misfits
FROM tested

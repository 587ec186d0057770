SELECT
    'Sales_Fact' AS mart,
    count(*) AS row_count,
    count(DISTINCT order_id) AS distinct_keys,
    count(DISTINCT date_id) AS distinct_date_ids
FROM sales_fact
UNION ALL
SELECT 'Customer_Dimension', count(*), count(DISTINCT customer_id), NULL
FROM customer_dimension
UNION ALL
SELECT 'Product_Dimension', count(*), count(DISTINCT product_id), NULL
FROM product_dimension
UNION ALL
SELECT 'Geography_Dimension', count(*), count(DISTINCT geography_id), NULL
FROM geography_dimension
UNION ALL
SELECT 'Time_Dimension', count(*), count(DISTINCT date_id), NULL
FROM time_dimension
UNION ALL
SELECT 'Segment_Dimension', count(*), count(DISTINCT segment_id), NULL
FROM segment_dimension
UNION ALL
SELECT 'Product_Category_Dimension', count(*), count(DISTINCT category_id), NULL
FROM product_category_dimension
UNION ALL
SELECT 'Region_Dimension', count(*), count(DISTINCT region_id), NULL
FROM region_dimension

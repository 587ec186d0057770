WITH pairs (key_column, value_column, key_value, value) AS (
    SELECT 'customer_id', 'customer_name', customer_id, customer_name FROM order_lines
    UNION ALL
    SELECT 'customer_id', 'segment', customer_id, segment FROM order_lines
    UNION ALL
    SELECT 'product_id', 'product_name', product_id, product_name FROM order_lines
    UNION ALL
    SELECT 'product_id', 'sub_category', product_id, sub_category FROM order_lines
    UNION ALL
    SELECT 'sub_category', 'category', sub_category, category FROM order_lines
    UNION ALL
    SELECT 'postal_code', 'city', postal_code, city FROM order_lines
    UNION ALL
    SELECT 'postal_code', 'state', postal_code, state FROM order_lines
    UNION ALL
    SELECT 'state', 'region', state, region FROM order_lines
    UNION ALL
    SELECT 'order_id', 'customer_id', order_id, customer_id FROM order_lines
), counted AS (
    SELECT *, count(*) AS uses
    FROM pairs
    WHERE key_value IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT
    key_column, value_column, key_value,
    count(*) AS value_count,
    sum(uses)::BIGINT AS row_count,
    first(value ORDER BY uses DESC, value) AS main_value,
    (sum(uses) - max(uses))::BIGINT AS other_rows
FROM counted
GROUP BY ALL
HAVING count(*) > 1

WITH offered AS (
    SELECT table_name, key_text, misfits, length(key_text) AS longest_id
    FROM offered_rows
    WHERE table_name <> 'dw_sales'
    UNION ALL
    SELECT
        'dw_sales', order_id, misfits,
        greatest(length(order_id), length(product_id), length(customer_id))
    FROM offered_sales
), tested AS (
    SELECT
        *,
        longest_id <= 50
            AND list_has_all(['order_id', 'product_id', 'customer_id'], misfits) AS fits
    FROM offered
)
SELECT
    table_name,
    count(*) FILTER (fits) AS loaded_rows,
    count(*) FILTER (NOT fits) AS rejected_rows,
    count(DISTINCT key_text) FILTER (fits) AS distinct_keys
FROM warehouse_tables
LEFT JOIN tested USING (table_name)
GROUP BY table_name

SELECT
    *,
    count(*) OVER same_id AS deliveries,
    count(DISTINCT [
        row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
        segment, country, city, state, postal_code, region, product_id, category, sub_category,
        product_name, sales, quantity, discount, profit
    ]) OVER same_id AS versions
FROM order_lines
WHERE row_id IS NOT NULL
WINDOW same_id AS (PARTITION BY row_id)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY file_name DESC, row_pos DESC) = 1
UNION ALL
SELECT *, 1, 1 FROM order_lines WHERE row_id IS NULL

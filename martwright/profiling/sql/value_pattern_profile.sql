SELECT
    column_name,
    regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS pattern,
    count(*) AS row_count,
    count(DISTINCT file_name) AS file_count,
    min(value) AS example
FROM order_lines
UNPIVOT (value FOR column_name IN (
    order_id, customer_id, product_id, postal_code, order_date, ship_date,
    sales, quantity, discount, profit
))
GROUP BY ALL

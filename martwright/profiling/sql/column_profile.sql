WITH names AS (
    SELECT column_name
    FROM (DESCRIBE order_lines)
    WHERE column_name NOT IN ('file_name', 'row_pos')
), cells AS (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS uses
    FROM parsed_lines
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
        segment, country, city, state, postal_code, region, product_id, category, sub_category,
        product_name, sales, quantity, discount, profit
    ))
)
SELECT
    column_name,
    count(seq) AS row_count,
    count(seq) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(DISTINCT value) AS distinct_count,
    min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length,
    first(value ORDER BY uses DESC, value) AS top_value,
    nullif(max(uses), 0) AS top_count,
    sum((value IS NOT NULL)::INT * CASE column_name
        WHEN 'order_date' THEN parsed_order_date IS NULL
        WHEN 'ship_date' THEN parsed_ship_date IS NULL
        WHEN 'sales' THEN parsed_sales IS NULL
        WHEN 'quantity' THEN parsed_quantity IS NULL
        WHEN 'discount' THEN parsed_discount IS NULL
        WHEN 'profit' THEN parsed_profit IS NULL
    END::INT)::BIGINT AS unparsable_count
FROM names
LEFT JOIN cells USING (column_name)
GROUP BY column_name

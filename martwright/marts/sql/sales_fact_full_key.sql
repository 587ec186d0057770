SELECT
    file_name, row_pos, order_id, product_id, customer_id, order_date, ship_date,
    sales, quantity, discount, profit, postal_code, date_id, geography_id
FROM keyed_lines

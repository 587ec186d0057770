SELECT
    file_name, row_pos, row_id, order_id, parsed_order_date AS order_date,
    parsed_ship_date AS ship_date, ship_mode, customer_id,
    coalesce(customer_name, 'Unknown') AS customer_name, segment, country, city, state, postal_code,
    region, product_id, category, sub_category, product_name, parsed_sales AS sales,
    parsed_quantity AS quantity, parsed_discount AS discount, parsed_profit AS profit
FROM judged_lines
WHERE outcome = 'kept'

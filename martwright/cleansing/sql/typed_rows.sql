SELECT
    file_name, row_pos, parsed_order_date AS order_date, parsed_ship_date AS ship_date,
    parsed_sales AS sales, parsed_quantity AS quantity, parsed_discount AS discount,
    parsed_profit AS profit
FROM parsed_lines

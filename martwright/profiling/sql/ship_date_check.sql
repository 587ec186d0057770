SELECT
    file_name, row_pos,
    (ship_date < order_date) IS TRUE AS by_text,
    (parsed_ship_date < parsed_order_date) IS TRUE AS by_date,
    (parsed_ship_date - parsed_order_date)::INT AS days_to_ship
FROM parsed_lines
WHERE by_text OR by_date

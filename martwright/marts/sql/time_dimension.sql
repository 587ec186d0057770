SELECT DISTINCT order_date, ship_date, date_id
FROM keyed_lines

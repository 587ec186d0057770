-- Every line with its parsed dates and measures, and its number in source order.
SELECT
    *,
    row_number() OVER (ORDER BY file_name, row_pos) AS seq,
    CASE
        WHEN regexp_matches(order_date, '^0000-|/0000$') THEN NULL
        WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d')
        THEN try_strptime(order_date, '%Y-%m-%d')
        WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}')
        THEN try_strptime(order_date, '%m/%d/%Y')
    END::DATE AS parsed_order_date,
    CASE
        WHEN regexp_matches(ship_date, '^0000-|/0000$') THEN NULL
        WHEN regexp_full_match(ship_date, '\d{4}-\d\d-\d\d')
        THEN try_strptime(ship_date, '%Y-%m-%d')
        WHEN regexp_full_match(ship_date, '\d\d?/\d\d?/\d{4}')
        THEN try_strptime(ship_date, '%m/%d/%Y')
    END::DATE AS parsed_ship_date,
    CASE
        WHEN regexp_full_match(trim(sales, E' \t'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(sales AS DOUBLE))
        THEN try_cast(sales AS DOUBLE) + 0
    END AS parsed_sales,
    CASE
        WHEN regexp_full_match(trim(quantity, E' \t'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(quantity AS DOUBLE))
        THEN try_cast(quantity AS DOUBLE) + 0
    END AS parsed_quantity,
    CASE
        WHEN regexp_full_match(trim(discount, E' \t'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(discount AS DOUBLE))
        THEN try_cast(discount AS DOUBLE) + 0
    END AS parsed_discount,
    CASE
        WHEN regexp_full_match(trim(profit, E' \t'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(profit AS DOUBLE))
        THEN try_cast(profit AS DOUBLE) + 0
    END AS parsed_profit
FROM order_lines

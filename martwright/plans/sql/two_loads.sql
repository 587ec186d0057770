-- The cleansed lines when the files staged before 2023 are loaded ahead of all others.
WITH runs AS (
    SELECT *, if(arrived_at < TIMESTAMPTZ '2023-01-01 00:00:00+00', 1, 2) AS load_run
    FROM judged_lines
    LEFT JOIN staged_files USING (file_name)
), survivors AS (
    SELECT *
    FROM runs
    WINDOW same_text AS (
        PARTITION BY
            row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
            segment, country, city, state, postal_code, region, product_id, category, sub_category,
            product_name, sales, quantity, discount, profit
    )
    QUALIFY bool_or(outcome = 'kept') OVER same_text
        AND row_number() OVER (same_text ORDER BY load_run, seq) = 1
)
SELECT
    load_run,
    row_number() OVER (ORDER BY load_run, seq) AS load_seq,
    file_name, row_pos, row_id, order_id, parsed_order_date AS order_date,
    parsed_ship_date AS ship_date, ship_mode, customer_id,
    coalesce(customer_name, 'Unknown') AS customer_name, segment, country, city, state, postal_code,
    region, product_id, category, sub_category, product_name, parsed_sales AS sales,
    parsed_quantity AS quantity, parsed_discount AS discount, parsed_profit AS profit
FROM survivors

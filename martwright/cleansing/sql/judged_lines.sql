-- Every line with its set of duplicates, and with what strict cleansing does to it.
SELECT
    *,
    count(*) OVER same_text AS copies,
    min(file_name) OVER same_text AS original_file,
    CASE
        WHEN seq > min(seq) OVER same_text THEN 'duplicate'
        WHEN order_id || product_id || customer_id || order_date || sales IS NULL THEN 'incomplete'
        WHEN parsed_sales = 0 AND parsed_quantity = 0 THEN 'zero_sales_quantity'
        WHEN parsed_ship_date < parsed_order_date THEN 'early_shipment'
        WHEN parsed_profit < 0 THEN 'negative_profit'
        WHEN parsed_profit IS NULL THEN 'missing_profit'
        WHEN regexp_full_match(postal_code, '\p{Nd}{5}(-\p{Nd}{4})?') THEN 'kept'
        ELSE 'invalid_postal_code'
    END AS outcome
FROM parsed_lines
WINDOW same_text AS (
    PARTITION BY
        row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
        segment, country, city, state, postal_code, region, product_id, category, sub_category,
        product_name, sales, quantity, discount, profit
)

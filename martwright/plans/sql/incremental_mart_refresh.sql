WITH firsts AS (
    SELECT
        *,
        min(load_seq) OVER (PARTITION BY order_date, ship_date) AS first_dates,
        min(load_seq) OVER (PARTITION BY country, state, postal_code) AS first_place
    FROM two_loads
)
SELECT
    file_name, row_pos, load_run, order_id, product_id, customer_id, order_date, ship_date,
    sales, quantity, discount, profit, postal_code,
    dense_rank() OVER (ORDER BY first_dates) AS date_id,
    dense_rank() OVER (ORDER BY first_place) AS geography_id
FROM firsts

WITH days AS (
    SELECT customer_id, order_date, last(segment ORDER BY file_name, row_pos) AS segment
    FROM clean_basic
    WHERE order_date IS NOT NULL AND segment IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM days
    QUALIFY segment
        IS DISTINCT FROM lag(segment) OVER (PARTITION BY customer_id ORDER BY order_date)
)
SELECT
    customer_id,
    row_number() OVER history::INT AS version,
    segment,
    order_date AS valid_from,
    lead(order_date) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date)

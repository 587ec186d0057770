WITH lines AS (
    SELECT
        *,
        count(DISTINCT customer_id) OVER (PARTITION BY customer_name, file_name) AS ids_in_file
    FROM order_lines
    WHERE customer_name IS NOT NULL AND customer_id IS NOT NULL
)
SELECT
    customer_name, customer_id,
    count(*) AS row_count,
    count(DISTINCT file_name) AS file_count,
    count(*) OVER same_name AS id_count,
    max(max(ids_in_file)) OVER same_name > 1 AS seen_within_file
FROM lines
GROUP BY customer_name, customer_id
WINDOW same_name AS (PARTITION BY customer_name)
QUALIFY id_count > 1

WITH canonical AS (
    SELECT customer_name, customer_id AS canonical_id
    FROM order_lines
    WHERE customer_name NOT IN ('', 'Unknown', 'N/A') AND customer_id IS NOT NULL
    GROUP BY customer_name, customer_id
    QUALIFY row_number() OVER (PARTITION BY customer_name ORDER BY count(*) DESC, customer_id) = 1
)
SELECT file_name, row_pos, customer_name, customer_id AS old_id, canonical_id
FROM order_lines
JOIN canonical USING (customer_name)
WHERE customer_id IS DISTINCT FROM canonical_id

WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, customer_name
    FROM order_lines
    WHERE customer_name NOT IN ('', 'Unknown', 'N/A')
), links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM uses AS a
    JOIN uses AS b ON a.customer_name = b.customer_name AND a.customer_id <> b.customer_id
), reach (customer_id, reached) AS (
    SELECT DISTINCT customer_id, customer_id FROM order_lines WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, there FROM reach JOIN links ON here = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY customer_id

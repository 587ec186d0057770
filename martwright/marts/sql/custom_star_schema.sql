WITH firsts AS (
    SELECT
        *,
        min(o_orderkey) FILTER (o_orderpriority IS NOT NULL)
            OVER (PARTITION BY o_orderpriority) AS first_priority,
        min(o_orderkey) OVER (PARTITION BY o_custkey, o_orderstatus) AS first_pair
    FROM orders
)
SELECT
    o_orderkey,
    if(o_orderpriority IS NULL, 0, dense_rank() OVER (ORDER BY first_priority)) AS priority_id,
    dense_rank() OVER (ORDER BY first_pair) AS customer_status_id,
    o_totalprice
FROM firsts

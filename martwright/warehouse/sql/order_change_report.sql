WITH stored (order_id, old_lines, old_sales, old_quantity, old_profit) AS (
    SELECT order_id, count(*), sum(sales), sum(quantity)::BIGINT, sum(profit)
    FROM dw_sales
    GROUP BY order_id
), incoming (order_id, new_lines, new_sales, new_quantity, new_profit) AS (
    SELECT order_id, count(*), sum(sales), sum(quantity)::BIGINT, sum(profit)
    FROM warehouse_fact_load
    GROUP BY order_id
)
SELECT *
FROM stored
JOIN incoming USING (order_id)
WHERE (old_lines, old_sales, old_quantity, old_profit)
    IS DISTINCT FROM (new_lines, new_sales, new_quantity, new_profit)

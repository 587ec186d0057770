SELECT
    entity,
    natural_id,
    row_number() OVER (PARTITION BY entity ORDER BY min(seq)) AS surrogate_key
FROM keyed_lines
UNPIVOT (natural_id FOR entity IN (
    order_id AS 'order', customer_id AS 'customer', product_id AS 'product'
))
GROUP BY entity, natural_id

SELECT
    region_name, segment_name,
    row_number() OVER (
        PARTITION BY region_name, segment_name ORDER BY sum(profit) DESC, product_id
    )::INT AS place,
    product_id,
    sum(profit)::DECIMAL(20, 2) AS profit,
    count(*) AS line_count
FROM warehouse_flat_sales
WHERE product_id IS NOT NULL AND profit IS NOT NULL
GROUP BY region_name, segment_name, product_id
QUALIFY place <= 10

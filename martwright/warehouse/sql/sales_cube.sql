SELECT
    grouping(order_year, region_name, category_name)::INT AS total_level,
    order_year, region_name, category_name,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(sales)::DECIMAL(20, 2) AS sales,
    sum(quantity)::BIGINT AS quantity,
    sum(profit)::DECIMAL(20, 2) AS profit
FROM (SELECT *, year(order_date)::INT AS order_year FROM warehouse_flat_sales)
GROUP BY CUBE (order_year, region_name, category_name)
HAVING count(*) > 0

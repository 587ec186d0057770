SELECT
    order_id,
    arg_min(customer_id, seq) AS customer_id,
    arg_min(date_id, seq) AS date_id,
    arg_min(geography_id, seq) AS geography_id,
    count(DISTINCT (customer_id, date_id, geography_id)) = 1 AS is_consistent,
    count(*) AS line_count,
    count(DISTINCT product_id) AS product_count,
    sum(sales) AS sales,
    sum(quantity) AS quantity,
    sum(profit) AS profit
FROM keyed_lines
GROUP BY order_id

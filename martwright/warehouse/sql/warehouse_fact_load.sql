SELECT
    try_cast(order_id AS BIGINT) AS order_id,
    try_cast(product_id AS BIGINT) AS product_id,
    try_cast(customer_id AS BIGINT) AS customer_id,
    date_id, geography_id,
    stored_sales AS sales,
    try_cast(quantity AS INT) AS quantity,
    stored_discount AS discount,
    stored_profit AS profit
FROM offered_sales
WHERE misfits = []

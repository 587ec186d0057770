-- The fact rows offered to the warehouse, converted, with the columns in which each misfits.
WITH converted AS (
    SELECT
        *,
        try_cast(sales::VARCHAR AS DECIMAL(10, 2)) AS stored_sales,
        try_cast(discount::VARCHAR AS DECIMAL(5, 2)) AS stored_discount,
        try_cast(profit::VARCHAR AS DECIMAL(10, 2)) AS stored_profit
    FROM keyed_lines
)
SELECT
    *,
    list_filter([
        if(regexp_full_match(order_id, '\d{1,18}'), NULL, 'order_id'),
        if(regexp_full_match(product_id, '\d{1,18}'), NULL, 'product_id'),
        if(regexp_full_match(customer_id, '\d{1,18}'), NULL, 'customer_id'),
        if(abs(sales) >= 99999999.995, 'sales', NULL),
        if(quantity IS DISTINCT FROM try_cast(quantity AS INT), 'quantity', NULL),
        if(abs(discount) >= 999.995, 'discount', NULL),
        if(abs(profit) >= 99999999.995, 'profit', NULL)
    ], lambda name: name IS NOT NULL) AS misfits
FROM converted

SELECT
    file_name, row_pos, product_id,
    sales / quantity AS unit_price,
    quantile_disc(sales / quantity, 0.5) OVER product AS median_price
FROM clean_basic
WHERE sales > 0 AND quantity > 0
WINDOW product AS (PARTITION BY product_id)
QUALIFY count(*) OVER product >= 5
    AND (unit_price > median_price * 10 OR unit_price < median_price / 10)

SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) FILTER (load_run = 1) AS rows_before,
    count(*) AS rows_after,
    sum(sales) AS sales_after,
    bool_or(load_run = 2) AS rewritten
FROM two_loads
GROUP BY order_month

SELECT
    date_trunc('month', parsed_order_date)::DATE AS order_month,
    outcome,
    count(*) AS row_count,
    sum(parsed_sales) AS sales,
    sum(parsed_profit) AS profit,
    count(*) / sum(count(*)) OVER (PARTITION BY order_month) AS row_share
FROM judged_lines
GROUP BY order_month, outcome

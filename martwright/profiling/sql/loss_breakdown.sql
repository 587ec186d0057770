SELECT
    category, sub_category, discount,
    count(*) AS line_count,
    count(*) FILTER (profit < 0) AS loss_lines,
    coalesce(sum(profit) FILTER (profit < 0), 0) AS loss_amount,
    sum(profit) AS net_profit,
    loss_lines / line_count AS loss_share
FROM clean_basic
WHERE profit IS NOT NULL
GROUP BY category, sub_category, discount

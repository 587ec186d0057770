WITH checked AS (
    SELECT file_name, row_pos, rule, date_trunc('month', parsed_order_date)::DATE AS order_month
    FROM parsed_lines
    JOIN row_rules ON parsed_order_date IS NOT NULL
), months AS (
    SELECT order_month, rule, count(*) AS row_count, count(row_findings.row_pos) AS finding_count
    FROM checked
    LEFT JOIN row_findings USING (file_name, row_pos, rule)
    GROUP BY ALL
)
SELECT
    *,
    finding_count / row_count AS rate,
    sum(finding_count) OVER earlier / sum(row_count) OVER earlier AS prior_rate
FROM months
WINDOW earlier AS (
    PARTITION BY rule
    ORDER BY order_month
    RANGE BETWEEN INTERVAL 3 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING
)

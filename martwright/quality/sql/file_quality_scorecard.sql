WITH applicable AS (
    SELECT file_name, rule, rule_no
    FROM file_sizes
    JOIN row_rules ON header IS NULL OR list_has_all(header, needs)
), counts AS (
    SELECT file_name, rule_no, count(row_pos) AS findings
    FROM applicable
    LEFT JOIN row_findings USING (file_name, rule)
    GROUP BY ALL
), files AS (
    SELECT file_name, row_count, count(DISTINCT row_pos) AS flagged_rows
    FROM file_sizes
    LEFT JOIN row_findings USING (file_name)
    GROUP BY ALL
)
SELECT
    file_name, row_count, flagged_rows,
    max(findings) FILTER (rule_no = 3) AS zero_sales,
    max(findings) FILTER (rule_no = 4) AS negative_sales,
    max(findings) FILTER (rule_no = 5) AS bad_discount,
    max(findings) FILTER (rule_no = 6) AS bad_postal_code,
    max(findings) FILTER (rule_no = 7) AS bad_country,
    max(findings) FILTER (rule_no = 8) AS early_shipment,
    max(findings) FILTER (rule_no = 9) AS id_conflict,
    max(findings) FILTER (rule_no = 10) AS negative_profit,
    (row_count - flagged_rows) / nullif(row_count, 0) AS pass_share
FROM files
LEFT JOIN counts USING (file_name)
GROUP BY file_name, row_count, flagged_rows

WITH lines AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY customer_name) AS ids
    FROM parsed_lines
    LEFT JOIN staged_files USING (file_name)
)
SELECT file_name, row_pos, rule
FROM lines
JOIN row_rules ON header IS NULL OR list_has_all(header, needs)
WHERE CASE rule_no
    WHEN 8 THEN parsed_ship_date < parsed_order_date
    WHEN 9 THEN customer_name IS NOT NULL AND ids > 1
END
UNION ALL
SELECT file_name, row_pos, rule
FROM row_findings
JOIN row_rules USING (rule)
WHERE rule_no NOT IN (8, 9)
UNION ALL
SELECT file_name, row_pos, 'Invalid Data Formats' FROM invalid_order_dates

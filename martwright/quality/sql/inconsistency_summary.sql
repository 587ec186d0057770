WITH fired AS (
    SELECT
        1 AS rule_no, 'Missing Columns' AS rule, 'expert' AS handling,
        sum(row_count)::BIGINT AS row_count, min(file_name) AS first_file,
        ': ' || arg_max(missing_names, file_name) || '.' AS detail
    FROM missing_columns
    HAVING sum(row_count) > 0
    UNION ALL
    SELECT 2, 'Invalid Data Formats', NULL, 0, min(file_name), ''
    FROM invalid_order_dates
    HAVING count(*) > 0
    UNION ALL
    SELECT rule_no, rule, handling, count(*), min(file_name), ''
    FROM row_findings
    JOIN row_rules USING (rule)
    GROUP BY rule_no, rule, handling
)
SELECT
    rule, description || detail AS description, suggestion, handling, row_count,
    row_number() OVER (ORDER BY first_file, rule_no)::INT AS sort_order
FROM fired
JOIN rule_texts USING (rule)

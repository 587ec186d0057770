SELECT rule, order_lines.*
FROM row_findings
JOIN order_lines USING (file_name, row_pos)
QUALIFY row_number() OVER (PARTITION BY rule, file_name ORDER BY row_pos) <= 2
UNION ALL
SELECT 'Missing Columns', *
FROM first_lines
SEMI JOIN missing_columns USING (file_name)

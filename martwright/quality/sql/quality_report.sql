WITH entries AS (
    SELECT rule, file_name, row_pos, '' AS detail FROM row_findings
    UNION ALL
    SELECT 'Missing Columns', file_name, row_pos, ': ' || missing_names || '.'
    FROM first_lines
    JOIN missing_columns USING (file_name)
    UNION ALL
    SELECT 'Invalid Data Formats', file_name, row_pos, ''
    FROM first_lines
    SEMI JOIN invalid_order_dates USING (file_name)
)
SELECT rule, file_name, row_pos, description || detail AS description
FROM entries
JOIN rule_texts USING (rule)

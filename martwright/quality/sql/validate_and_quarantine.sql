SELECT
    file_name, row_pos, row_id, order_id,
    list(rule ORDER BY rule_no) AS rules,
    bool_or(rule_no IN (8, 10)) AS needs_review
FROM order_lines
JOIN row_findings USING (file_name, row_pos)
JOIN row_rules USING (rule)
GROUP BY ALL

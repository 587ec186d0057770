SELECT file_name, row_pos, order_date, count(*) OVER (PARTITION BY file_name) AS invalid_in_file
FROM parsed_lines
LEFT JOIN staged_files USING (file_name)
WHERE parsed_order_date IS NULL AND (header IS NULL OR list_contains(header, 'Order Date'))

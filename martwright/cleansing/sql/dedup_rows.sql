SELECT order_lines.*, copies
FROM order_lines
JOIN judged_lines USING (file_name, row_pos)
WHERE outcome <> 'duplicate'

SELECT file_name, row_pos, row_id, order_id, outcome AS reason
FROM judged_lines
WHERE outcome <> 'kept'

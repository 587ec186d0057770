-- Every file that is registered or has lines, with its header and its number of lines.
SELECT file_name, header, count(row_pos) AS row_count
FROM staged_files
FULL JOIN order_lines USING (file_name)
GROUP BY ALL

SELECT * EXCLUDE (file_name, row_pos)
FROM clean_strict

-- The first two lines of each file.
SELECT *
FROM order_lines
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY row_pos) <= 2

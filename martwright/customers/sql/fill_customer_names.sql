WITH nameless AS (
    SELECT * FROM parsed_lines WHERE customer_name IS NULL
), donors AS (
    SELECT * FROM parsed_lines WHERE customer_name NOT IN ('', 'Unknown', 'N/A')
)
SELECT
    nameless.file_name, nameless.row_pos, nameless.customer_id,
    coalesce(donors.customer_name, 'Unknown') AS customer_name,
    donors.file_name AS donor_file,
    donors.row_pos AS donor_pos
FROM nameless
ASOF LEFT JOIN donors ON nameless.customer_id = donors.customer_id AND nameless.seq > donors.seq

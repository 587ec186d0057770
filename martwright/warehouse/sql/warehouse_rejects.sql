SELECT
    table_name, key_text, column_name,
    CASE
        WHEN column_name IN ('sales', 'discount', 'profit') THEN 'overflow'
        WHEN column_name = 'quantity' OR ends_with(column_name, '_id') THEN 'not_integer'
        ELSE 'too_long'
    END AS reason,
    count(*) AS row_count
FROM (SELECT table_name, key_text, unnest(misfits) AS column_name FROM offered_rows)
GROUP BY ALL

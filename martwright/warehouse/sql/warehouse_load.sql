SELECT
    table_name,
    count(*) FILTER (misfits = []) AS loaded_rows,
    count(*) FILTER (misfits <> []) AS rejected_rows,
    count(DISTINCT try_cast(key_text AS BIGINT)) FILTER (misfits = []) AS distinct_keys
FROM warehouse_tables
LEFT JOIN offered_rows USING (table_name)
GROUP BY table_name

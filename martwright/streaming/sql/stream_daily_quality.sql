SELECT
    make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day,
    rule,
    count(*) AS finding_count,
    min(file_name) AS first_file
FROM row_findings
LEFT JOIN staged_files USING (file_name)
WHERE rule <> 'Inconsistent Customer IDs'
GROUP BY ALL

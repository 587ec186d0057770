WITH files AS (
    SELECT file_name, count(*) AS file_rows, bool_and(outcome = 'duplicate') AS is_full_resend
    FROM judged_lines
    GROUP BY ALL
)
SELECT file_name, original_file, count(*) AS duplicate_rows, file_rows, is_full_resend
FROM judged_lines
JOIN files USING (file_name)
WHERE outcome = 'duplicate'
GROUP BY ALL

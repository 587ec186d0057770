SELECT * FROM dw_segments
UNION ALL
SELECT
    (SELECT coalesce(max(segment_id), 0) FROM dw_segments) + row_number() OVER (ORDER BY min(seq)),
    segment
FROM fitting_customer_lines
ANTI JOIN dw_segments ON segment = segment_name
WHERE segment IS NOT NULL
GROUP BY segment

WITH segments AS (
    SELECT segment_name AS segment, min(segment_id) AS segment_id FROM merged_segments GROUP BY ALL
), incoming AS (
    SELECT customer_id, customer_name, coalesce(segment_id, 0) AS segment_id
    FROM fitting_customer_lines
    LEFT JOIN segments USING (segment)
    QUALIFY seq = max(seq) OVER (PARTITION BY customer_id)
)
SELECT
    *,
    if(customer_id IN (SELECT customer_id FROM dw_customers), 'replaced', 'inserted') AS action
FROM incoming
UNION ALL
SELECT *, 'kept' FROM dw_customers ANTI JOIN incoming USING (customer_id)

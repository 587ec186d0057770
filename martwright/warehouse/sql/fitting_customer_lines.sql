SELECT seq, try_cast(customer_id AS BIGINT) AS customer_id, customer_name, segment
FROM keyed_lines
WHERE regexp_full_match(customer_id, '\d{1,18}')
    AND length(customer_name) <= 100
    AND (segment IS NULL OR length(segment) <= 50)

SELECT
    customer_name,
    list(customer_id ORDER BY customer_id) AS customer_ids,
    sum(row_count)::BIGINT AS row_count
FROM customer_id_conflicts
GROUP BY customer_name

WITH lines AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY file_name, customer_name) AS ids
    FROM parsed_lines
    LEFT JOIN staged_files USING (file_name)
)
SELECT file_name, row_pos, rule
FROM lines
JOIN row_rules ON header IS NULL OR list_has_all(header, needs)
WHERE CASE rule_no
    WHEN 3 THEN parsed_sales = 0 AND parsed_quantity = 0
    WHEN 4 THEN parsed_sales < 0
    WHEN 5 THEN parsed_discount NOT BETWEEN 0 AND 1
    WHEN 6 THEN regexp_full_match(postal_code, '\p{Nd}{5}(-\p{Nd}{4})?') IS NOT TRUE
    WHEN 7 THEN country IS DISTINCT FROM 'United States'
    WHEN 8 THEN ship_date < order_date
    WHEN 9 THEN customer_name IS NOT NULL AND ids > 1
    WHEN 10 THEN parsed_profit < 0
END

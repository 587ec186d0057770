WITH stripped AS (
    SELECT *, regexp_replace(trim(postal_code, ' '), '\.0$', '') AS code FROM order_lines
), codes AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(code, '\d{4}') THEN '0' || code
            WHEN regexp_full_match(code, '\d{9}') THEN code[:5] || '-' || code[6:]
            ELSE code
        END AS repaired
    FROM stripped
)
SELECT
    file_name, row_pos, 'discount' AS column_name, discount AS old_value,
    if(parsed_discount < 0, '0', '1') AS new_value
FROM parsed_lines
WHERE parsed_discount NOT BETWEEN 0 AND 1
UNION ALL
SELECT file_name, row_pos, 'country', country, 'United States'
FROM order_lines
WHERE country <> 'United States'
    AND lower(regexp_replace(country, '[^A-Za-z]', '', 'g'))
        IN ('us', 'usa', 'unitedstates', 'unitedstatesofamerica')
UNION ALL
SELECT file_name, row_pos, 'postal_code', postal_code, repaired
FROM codes
WHERE repaired <> postal_code AND regexp_full_match(repaired, '\p{Nd}{5}(-\p{Nd}{4})?')

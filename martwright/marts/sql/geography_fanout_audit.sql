WITH codes AS (
    SELECT postal_code, count(*) AS dimension_rows, count(DISTINCT geography_id) AS geography_ids
    FROM geography_dimension
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT
    postal_code, dimension_rows, geography_ids,
    count(*) AS clean_rows,
    count(*) * dimension_rows AS fact_rows,
    coalesce(sum(sales) * (dimension_rows - 1), 0) AS excess_sales
FROM clean_strict
JOIN codes USING (postal_code)
GROUP BY postal_code, dimension_rows, geography_ids

-- The cleansed lines with all six surrogate keys, numbered by first appearance.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY file_name, row_pos) AS seq FROM clean_strict
), firsts AS (
    SELECT
        *,
        min(seq) FILTER (segment IS NOT NULL) OVER (PARTITION BY segment) AS first_segment,
        min(seq) FILTER (sub_category IS NOT NULL) OVER (PARTITION BY sub_category)
            AS first_sub_category,
        min(seq) FILTER (category IS NOT NULL) OVER (PARTITION BY category) AS first_category,
        min(seq) FILTER (region IS NOT NULL) OVER (PARTITION BY region) AS first_region,
        min(seq) OVER (PARTITION BY country, state, postal_code) AS first_place,
        min(seq) OVER (PARTITION BY order_date, ship_date) AS first_dates
    FROM numbered
)
SELECT
    *,
    if(segment IS NULL, 0, dense_rank() OVER (ORDER BY first_segment)) AS segment_id,
    if(sub_category IS NULL, 0, dense_rank() OVER (ORDER BY first_sub_category)) AS sub_category_id,
    if(category IS NULL, 0, dense_rank() OVER (ORDER BY first_category)) AS category_id,
    if(region IS NULL, 0, dense_rank() OVER (ORDER BY first_region)) AS region_id,
    dense_rank() OVER (ORDER BY first_place) AS geography_id,
    dense_rank() OVER (ORDER BY first_dates) AS date_id
FROM firsts

WITH staged AS (
    SELECT
        try_cast(product_id AS BIGINT) AS id,
        last(product_name ORDER BY file_name, row_pos) AS new_name,
        last(sub_category ORDER BY file_name, row_pos) AS new_sub_category
    FROM clean_strict
    WHERE regexp_full_match(product_id, '\d{1,18}')
    GROUP BY id
), held AS (
    SELECT product_id AS id, product_name AS old_name, sub_category_name AS old_sub_category
    FROM (SELECT DISTINCT ON (product_id) * FROM dw_products ORDER BY ALL)
    LEFT JOIN (SELECT DISTINCT ON (sub_category_id) * FROM dw_sub_categories ORDER BY ALL)
        USING (sub_category_id)
    WHERE product_id IS NOT NULL
)
SELECT
    id AS product_id,
    CASE
        WHEN held.id IS NULL THEN 'added'
        WHEN staged.id IS NULL THEN 'not_seen'
        ELSE concat_ws(
            '_and_',
            if(old_name IS DISTINCT FROM new_name, 'renamed', NULL),
            if(old_sub_category IS DISTINCT FROM new_sub_category, 'moved', NULL)
        )
    END AS change,
    old_name, new_name, old_sub_category, new_sub_category
FROM held
FULL JOIN staged USING (id)
WHERE change <> ''

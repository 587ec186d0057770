WITH ids AS (
    SELECT DISTINCT try_cast(row_id AS BIGINT) AS id
    FROM order_lines
    WHERE regexp_full_match(row_id, '\d{1,18}')
), neighbours AS (
    SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM ids
)
SELECT id + 1 AS first_missing, next_id - 1 AS last_missing, next_id - id - 1 AS missing_count
FROM neighbours
WHERE next_id > id + 1

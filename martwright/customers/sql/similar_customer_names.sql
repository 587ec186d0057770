-- Two names are one edit apart if they agree before and after one spot, at which at least one of
-- them has a character. DuckDB's own edit distance counts bytes, not code points.
WITH names AS (
    SELECT
        trim(regexp_replace(
            translate(customer_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            ' +', ' ', 'g'
        ), ' ') AS name,
        count(*) AS uses,
        list(DISTINCT customer_id) AS ids
    FROM order_lines
    GROUP BY name
    HAVING length(name) >= 5
), cuts AS (
    SELECT name, unnest(range(length(name) + 1)) AS cut FROM names
), spots AS (
    SELECT name, name[:cut] AS head, name[cut + 1:] AS tail FROM cuts
    UNION ALL
    SELECT name, name[:cut], name[cut + 2:] FROM cuts
), pairs AS (
    SELECT DISTINCT a.name AS name_a, b.name AS name_b
    FROM spots AS a
    JOIN spots AS b ON a.head = b.head AND a.tail = b.tail AND a.name < b.name
)
SELECT name_a, name_b, a.uses AS rows_a, b.uses AS rows_b, list_has_any(a.ids, b.ids) AS share_an_id
FROM pairs
JOIN names AS a ON a.name = name_a
JOIN names AS b ON b.name = name_b

WITH items AS (
    SELECT *, count(DISTINCT l_partkey) OVER (PARTITION BY l_orderkey, l_linenumber) AS parts
    FROM lineitem
    LEFT JOIN orders ON o_orderkey = l_orderkey
), counts AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (l_extendedprice = 0 AND l_quantity = 0) AS zero_amounts,
        count(*) FILTER (l_extendedprice < 0) AS negative_amount,
        count(*) FILTER (l_discount NOT BETWEEN 0 AND 0.08 AND NOT isnan(l_discount))
            AS discount_range,
        count(*) FILTER (l_returnflag IS NULL OR l_returnflag NOT IN ('A', 'N')) AS allowed_values,
        count(*) FILTER (l_shipdate < o_orderdate) AS ship_before_order,
        count(*) FILTER (l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL AND parts > 1)
            AS conflicting_ids
    FROM items
)
SELECT rule, checked_rows, failing_rows
FROM counts
UNPIVOT (failing_rows FOR rule IN (
    zero_amounts, negative_amount, discount_range, allowed_values, ship_before_order,
    conflicting_ids
))

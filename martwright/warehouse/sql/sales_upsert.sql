WITH pairs AS (
    SELECT [order_date, ship_date] AS pair, min(date_id) AS old_id, min(seq) AS first_seq
    FROM (
        SELECT order_date, ship_date, date_id FROM dw_dates
        UNION ALL BY NAME
        SELECT order_date, ship_date, seq FROM keyed_lines
    )
    GROUP BY ALL
), dates AS (
    SELECT
        pair,
        coalesce(
            old_id,
            (SELECT coalesce(max(date_id), 0) FROM dw_dates)
                + row_number() OVER (PARTITION BY old_id ORDER BY first_seq)
        ) AS date_id
    FROM pairs
), incoming AS (
    SELECT
        try_cast(order_id AS BIGINT) AS order_id,
        try_cast(product_id AS BIGINT) AS product_id,
        try_cast(customer_id AS BIGINT) AS customer_id,
        dates.date_id, places.geography_id,
        stored_sales AS sales,
        try_cast(quantity AS INT) AS quantity,
        stored_discount AS discount,
        stored_profit AS profit
    FROM offered_sales AS lines
    JOIN dates ON pair = [order_date, ship_date]
    JOIN geography_key_extension AS places
        ON [places.country, places.state, places.postal_code]
            = [lines.country, lines.state, lines.postal_code]
    WHERE misfits = []
)
SELECT *, if(order_id IN (SELECT order_id FROM dw_sales), 'replaced', 'inserted') AS action
FROM incoming
UNION ALL
SELECT *, 'kept' FROM dw_sales ANTI JOIN incoming USING (order_id)

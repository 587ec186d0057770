WITH new_place_lines AS (
    SELECT seq, places.geography_id, lines.country, lines.state, city, lines.postal_code, region
    FROM keyed_lines AS lines
    JOIN geography_key_extension AS places
        ON [places.country, places.state, places.postal_code]
            = [lines.country, lines.state, lines.postal_code]
    WHERE is_new
        AND greatest(len(lines.country), len(lines.state), len(city), len(region), 0) <= 50
), regions AS (
    SELECT * FROM dw_regions
    UNION ALL
    SELECT
        (SELECT coalesce(max(region_id), 0) FROM dw_regions)
            + row_number() OVER (ORDER BY min(seq)),
        region
    FROM new_place_lines
    ANTI JOIN dw_regions ON region = region_name
    WHERE region IS NOT NULL
    GROUP BY region
), new_places AS (
    SELECT
        geography_id, country, state, arg_min(city, seq) AS city, postal_code,
        arg_min(region, seq) AS region
    FROM new_place_lines
    GROUP BY ALL
), geographies AS (
    (SELECT DISTINCT ON (geography_id) * FROM dw_geographies ORDER BY ALL)
    UNION ALL
    SELECT
        * EXCLUDE (region),
        (SELECT coalesce(min(region_id), 0) FROM regions WHERE region_name = region)
    FROM new_places
), customers AS (
    SELECT DISTINCT ON (customer_id) * EXCLUDE (action) FROM customer_upsert ORDER BY ALL
), products AS (
    SELECT DISTINCT ON (product_id) * EXCLUDE (action) FROM product_upsert ORDER BY ALL
), incoming AS (
    SELECT * EXCLUDE (action)
    FROM sales_upsert
    SEMI JOIN customers USING (customer_id)
    SEMI JOIN products USING (product_id)
    SEMI JOIN geographies USING (geography_id)
    WHERE action <> 'kept'
), dates AS (
    SELECT * FROM dw_dates
    UNION ALL
    SELECT
        (SELECT coalesce(max(date_id), 0) FROM dw_dates) + row_number() OVER (ORDER BY min(seq)),
        order_date,
        ship_date
    FROM keyed_lines AS lines
    ANTI JOIN dw_dates AS old
        ON [old.order_date, old.ship_date] = [lines.order_date, lines.ship_date]
    GROUP BY order_date, ship_date
)
SELECT
    order_id, customer_id, customer_name, segment_name, product_id, product_name,
    sub_category_name, category_name, country, state, city, postal_code, region_name,
    order_date, ship_date, sales, quantity, discount, profit
FROM (FROM incoming UNION ALL FROM dw_sales ANTI JOIN incoming USING (order_id))
LEFT JOIN products USING (product_id)
LEFT JOIN geographies USING (geography_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN dates USING (date_id)
LEFT JOIN regions USING (region_id)
LEFT JOIN merged_segments USING (segment_id)

WITH segments AS (
    SELECT segment_id AS id, CASE
        WHEN segment_id IS NULL THEN 'null_key'
        WHEN row_number() OVER (
            PARTITION BY segment_id ORDER BY segment_name
        ) > 1 THEN 'duplicate_key'
        ELSE 'accepted'
    END AS outcome
    FROM dw_segments
), regions AS (
    SELECT region_id AS id, CASE
        WHEN region_id IS NULL THEN 'null_key'
        WHEN row_number() OVER (
            PARTITION BY region_id ORDER BY region_name
        ) > 1 THEN 'duplicate_key'
        ELSE 'accepted'
    END AS outcome
    FROM dw_regions
), categories AS (
    SELECT category_id AS id, CASE
        WHEN category_id IS NULL THEN 'null_key'
        WHEN row_number() OVER (
            PARTITION BY category_id ORDER BY category_name
        ) > 1 THEN 'duplicate_key'
        ELSE 'accepted'
    END AS outcome
    FROM dw_categories
), dates AS (
    SELECT date_id AS id, CASE
        WHEN date_id IS NULL THEN 'null_key'
        WHEN row_number() OVER (
            PARTITION BY date_id ORDER BY order_date, ship_date
        ) > 1 THEN 'duplicate_key'
        ELSE 'accepted'
    END AS outcome
    FROM dw_dates
), customers AS (
    SELECT customer_id AS id, CASE
        WHEN customer_id IS NULL THEN 'null_key'
        WHEN row_number() OVER (
            PARTITION BY customer_id ORDER BY customer_name, segment_id
        ) > 1 THEN 'duplicate_key'
        WHEN segment_id IS NOT NULL
            AND segment_id NOT IN (SELECT id FROM segments WHERE outcome = 'accepted')
            THEN 'orphan'
        ELSE 'accepted'
    END AS outcome
    FROM dw_customers
), sub_categories AS (
    SELECT sub_category_id AS id, CASE
        WHEN sub_category_id IS NULL THEN 'null_key'
        WHEN row_number() OVER (
            PARTITION BY sub_category_id ORDER BY sub_category_name, category_id
        ) > 1 THEN 'duplicate_key'
        WHEN category_id IS NOT NULL
            AND category_id NOT IN (SELECT id FROM categories WHERE outcome = 'accepted')
            THEN 'orphan'
        ELSE 'accepted'
    END AS outcome
    FROM dw_sub_categories
), geographies AS (
    SELECT geography_id AS id, CASE
        WHEN geography_id IS NULL THEN 'null_key'
        WHEN row_number() OVER (
            PARTITION BY geography_id ORDER BY country, state, city, postal_code, region_id
        ) > 1 THEN 'duplicate_key'
        WHEN region_id IS NOT NULL
            AND region_id NOT IN (SELECT id FROM regions WHERE outcome = 'accepted')
            THEN 'orphan'
        ELSE 'accepted'
    END AS outcome
    FROM dw_geographies
), products AS (
    SELECT product_id AS id, CASE
        WHEN product_id IS NULL THEN 'null_key'
        WHEN row_number() OVER (
            PARTITION BY product_id ORDER BY product_name, sub_category_id
        ) > 1 THEN 'duplicate_key'
        WHEN sub_category_id IS NOT NULL
            AND sub_category_id NOT IN (SELECT id FROM sub_categories WHERE outcome = 'accepted')
            THEN 'orphan'
        ELSE 'accepted'
    END AS outcome
    FROM dw_products
), sales AS (
    SELECT order_id AS id, CASE
        WHEN order_id IS NULL THEN 'null_key'
        WHEN product_id IS NOT NULL
            AND product_id NOT IN (SELECT id FROM products WHERE outcome = 'accepted')
            THEN 'orphan'
        WHEN customer_id IS NOT NULL
            AND customer_id NOT IN (SELECT id FROM customers WHERE outcome = 'accepted')
            THEN 'orphan'
        WHEN date_id IS NOT NULL
            AND date_id NOT IN (SELECT id FROM dates WHERE outcome = 'accepted')
            THEN 'orphan'
        WHEN geography_id IS NOT NULL
            AND geography_id NOT IN (SELECT id FROM geographies WHERE outcome = 'accepted')
            THEN 'orphan'
        ELSE 'accepted'
    END AS outcome
    FROM dw_sales
), counted (table_name, outcomes) AS (
    SELECT 'dw_segments', histogram(outcome) FROM segments
    UNION ALL
    SELECT 'dw_regions', histogram(outcome) FROM regions
    UNION ALL
    SELECT 'dw_categories', histogram(outcome) FROM categories
    UNION ALL
    SELECT 'dw_dates', histogram(outcome) FROM dates
    UNION ALL
    SELECT 'dw_customers', histogram(outcome) FROM customers
    UNION ALL
    SELECT 'dw_sub_categories', histogram(outcome) FROM sub_categories
    UNION ALL
    SELECT 'dw_geographies', histogram(outcome) FROM geographies
    UNION ALL
    SELECT 'dw_products', histogram(outcome) FROM products
    UNION ALL
    SELECT 'dw_sales', histogram(outcome) FROM sales
)
SELECT
    table_name,
    coalesce(outcomes['accepted'], 0)::BIGINT AS accepted_rows,
    coalesce(outcomes['null_key'], 0)::BIGINT AS null_key_rows,
    coalesce(outcomes['duplicate_key'], 0)::BIGINT AS duplicate_key_rows,
    coalesce(outcomes['orphan'], 0)::BIGINT AS orphan_rows
FROM counted

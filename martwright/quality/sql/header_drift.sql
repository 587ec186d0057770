WITH layouts AS (
    SELECT
        file_name,
        row_count,
        list_filter(
            header, lambda name, i: name IS NOT NULL AND list_position(header, name) = i
        ) AS own,
        [
            'Row ID', 'Order ID', 'Order Date', 'Ship Date', 'Ship Mode', 'Customer ID',
            'Customer Name', 'Segment', 'Country', 'City', 'State', 'Postal Code', 'Region',
            'Product ID', 'Category', 'Sub-Category', 'Product Name', 'Sales', 'Quantity',
            'Discount', 'Profit'
        ] AS standard
    FROM file_sizes
)
SELECT
    file_name,
    list_filter(standard, lambda name: NOT list_contains(own, name)) AS missing_names,
    list_filter(own, lambda name: NOT list_contains(standard, name)) AS extra_names,
    list_filter(own, lambda name: list_contains(standard, name))
        <> list_filter(standard, lambda name: list_contains(own, name)) AS reordered,
    row_count
FROM layouts
WHERE own <> standard

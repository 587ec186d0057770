SELECT
    file_name,
    array_to_string(list_filter([
        'Order ID', 'Order Date', 'Ship Date', 'Customer ID', 'Customer Name', 'Sales', 'Quantity',
        'Discount', 'Profit', 'Postal Code', 'Country'
    ], lambda name: NOT list_contains(header, name)), ', ') AS missing_names,
    row_count
FROM file_sizes
WHERE header IS NOT NULL AND missing_names <> ''

SELECT unnest([
    'dw_segments', 'dw_regions', 'dw_categories', 'dw_dates', 'dw_customers', 'dw_sub_categories',
    'dw_geographies', 'dw_products', 'dw_sales'
]) AS table_name

SELECT * FROM (VALUES
    (3, 'Zero Sales and Quantity', 'programmatic', ['Sales', 'Quantity']),
    (4, 'Negative Sales Values', 'programmatic', ['Sales', 'Quantity']),
    (5, 'Unrealistic Discount Values', 'programmatic', ['Discount']),
    (6, 'Invalid Postal Codes', 'programmatic', ['Postal Code']),
    (7, 'Inconsistent Country Names', 'programmatic', ['Country']),
    (8, 'Mismatched Order and Ship Dates', 'investigate', ['Order Date', 'Ship Date']),
    (9, 'Inconsistent Customer IDs', 'programmatic', ['Customer ID', 'Customer Name']),
    (10, 'Negative Profit Values', 'business', ['Profit'])
) AS rules (rule_no, rule, handling, needs)

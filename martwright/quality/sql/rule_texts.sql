SELECT * FROM (VALUES
    (
        'Missing Columns',
        'The file lacks required columns',
        'Ask a subject-matter expert to agree on one layout with the sender.'
    ),
    (
        'Invalid Data Formats',
        'An order date is missing or is not a real day in a known format.',
        'Ask the sender to export dates as yyyy-MM-dd.'
    ),
    (
        'Zero Sales and Quantity',
        'The line sells no units for no money.',
        'Drop the line, or restore its amounts from the source system.'
    ),
    (
        'Negative Sales Values',
        'The sales amount is below zero.',
        'Put the sign right, or leave the line out.'
    ),
    (
        'Unrealistic Discount Values',
        'The discount is not a fraction from 0 to 1.',
        'Move the discount to the nearer end of that range.'
    ),
    (
        'Invalid Postal Codes',
        'The postal code is missing, or is neither a ZIP nor a ZIP+4 code.',
        'Restore lost zeros and hyphens, and reject what still does not fit.'
    ),
    (
        'Inconsistent Country Names',
        'The country is missing, or is not written as United States.',
        'Map the known spellings to the standard one.'
    ),
    (
        'Mismatched Order and Ship Dates',
        'The ship date comes before the order date.',
        'Find out with the sender which of the two dates is wrong.'
    ),
    (
        'Inconsistent Customer IDs',
        'The customer''s name occurs with more than one id.',
        'Give each name the id that it has most often.'
    ),
    (
        'Negative Profit Values',
        'The line was sold at a loss.',
        'Ask the business whether the loss is real, and what caused it.'
    )
) AS texts (rule, description, suggestion)

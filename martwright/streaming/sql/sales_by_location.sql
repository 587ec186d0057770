-- What a streamed star holds per location. Its keys are left out, as they depend on arrival.
SELECT
    country, state, postal_code,
    count(*) AS fact_rows,
    count(DISTINCT date_id) AS date_ids,
    sum(sales) AS sales
FROM keyed_lines
GROUP BY ALL

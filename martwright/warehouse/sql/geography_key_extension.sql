WITH places AS (
    SELECT
        country, state, postal_code,
        min(geography_id) AS old_id, min(seq) AS first_seq, count(seq) AS line_count
    FROM (
        SELECT country, state, postal_code, geography_id FROM dw_geographies
        UNION ALL BY NAME
        SELECT country, state, postal_code, seq FROM keyed_lines
    )
    GROUP BY ALL
)
SELECT
    country, state, postal_code,
    coalesce(
        old_id,
        (SELECT coalesce(max(geography_id), 0) FROM dw_geographies)
            + row_number() OVER (PARTITION BY old_id ORDER BY first_seq)
    ) AS geography_id,
    old_id IS NULL AS is_new,
    line_count
FROM places

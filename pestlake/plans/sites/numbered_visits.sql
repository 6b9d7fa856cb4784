-- The dated visits to each site, numbered by `step`.
SELECT
    *,
    row_number() OVER (PARTITION BY latitude, longitude ORDER BY inspection_date, socrata_id)
        AS step
FROM {{located_inspections}}
WHERE inspection_date IS NOT NULL

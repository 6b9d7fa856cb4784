SELECT column_name, value, count(*) AS n_records, min(socrata_id) AS example_id
FROM (
    SELECT 'borough' AS column_name, borough AS value, socrata_id
    FROM inspections
    WHERE borough NOT IN ('Bronx', 'Brooklyn', 'Manhattan', 'Queens', 'Staten Island')
    UNION ALL
    SELECT 'result', result, socrata_id
    FROM {{bucketed_inspections}}
    WHERE bucket = 'other' AND result IS NOT NULL
)
GROUP BY ALL

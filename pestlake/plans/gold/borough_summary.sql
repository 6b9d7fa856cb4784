WITH counts AS (
    SELECT
        borough,
        count(*) AS n,
        count(*) FILTER (bucket = 'passed') AS passed,
        count(*) FILTER (bucket = 'failed') AS failed,
        count(*) FILTER (bucket = 'treated') AS treated,
        count(*) FILTER (bucket = 'monitoring') AS monitoring,
        max(inspection_date) AS last_inspection_date
    FROM {{bucketed_inspections}}
    WHERE borough IS NOT NULL
    GROUP BY ALL
)
SELECT
    borough,
    n AS total_inspections,
    passed,
    ((20000 * passed + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS pass_rate,
    failed,
    ((20000 * failed + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS fail_rate,
    treated,
    ((20000 * treated + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS treated_rate,
    monitoring,
    ((20000 * monitoring + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS monitoring_rate,
    last_inspection_date
FROM counts

WITH counts AS (
    SELECT
        zip_code,
        borough,
        count(*) AS n,
        count(*) FILTER (bucket = 'failed') AS failed,
        count(*) FILTER (bucket = 'treated') AS treated
    FROM {{bucketed_inspections}}
    WHERE zip_code IS NOT NULL AND borough IS NOT NULL
    GROUP BY ALL
)
SELECT
    zip_code,
    borough,
    n AS total_inspections,
    failed,
    ((20000 * failed + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS fail_rate,
    treated,
    ((20000 * treated + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS treated_rate,
    ((20000 * (treated + 2 * failed) + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2)
        AS infestation_score
FROM counts

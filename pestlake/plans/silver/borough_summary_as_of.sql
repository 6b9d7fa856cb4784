-- Prefixing the id with the cut-off merges each cut-off on its own.
WITH dated AS (
    SELECT
        *,
        unnest(generate_series(DATE '2025-02-01', DATE '2025-08-01', INTERVAL 1 MONTH))::DATE
            AS as_of
    FROM {{stored_then_updates}}
),
arrivals AS (
    SELECT * REPLACE (as_of || socrata_id AS socrata_id)
    FROM dated
    WHERE received_at IS NULL OR received_at < as_of
),
counts AS (
    SELECT
        as_of,
        borough,
        count(*) AS n,
        count(*) FILTER (bucket = 'passed') AS passed,
        count(*) FILTER (bucket = 'failed') AS failed,
        count(*) FILTER (bucket = 'treated') AS treated,
        count(*) FILTER (bucket = 'monitoring') AS monitoring
    FROM (WITH inspections AS {{winning_arrivals}} FROM {{bucketed_inspections}})
    WHERE borough IS NOT NULL
    GROUP BY ALL
)
SELECT
    * RENAME (n AS total_inspections),
    ((20000 * failed + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS fail_rate
FROM counts

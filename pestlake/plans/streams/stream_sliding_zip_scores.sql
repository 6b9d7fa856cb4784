WITH counts AS (
    SELECT
        date_trunc('week', inspection_date)::TIMESTAMP - to_days(days_back) AS window_start,
        window_start + INTERVAL 28 DAYS AS window_end,
        zip_code,
        borough,
        count(*) AS n,
        count(*) FILTER (bucket = 'failed') AS failed,
        count(*) FILTER (bucket = 'treated') AS treated
    FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM {{bucketed_inspections}})
    WHERE zip_code IS NOT NULL AND borough IS NOT NULL AND inspection_date IS NOT NULL
    GROUP BY window_start, zip_code, borough
)
SELECT
    * RENAME (n AS total_inspections),
    ((20000 * (treated + 2 * failed) + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2)
        AS infestation_score
FROM counts

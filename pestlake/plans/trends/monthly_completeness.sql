WITH counts AS (
    SELECT
        year(inspection_date)::INT AS year,
        month(inspection_date)::INT AS month,
        wait_days,
        count(*) AS n,
        count(*) FILTER (
            created_at
                < date_trunc('month', inspection_date) + INTERVAL 1 MONTH + to_days(wait_days)
        ) AS published
    FROM (SELECT *, unnest([0, 7, 30, 90, 365]) AS wait_days FROM inspections)
    WHERE inspection_date IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    * RENAME (n AS total_inspections),
    ((20000 * published + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS published_rate
FROM counts

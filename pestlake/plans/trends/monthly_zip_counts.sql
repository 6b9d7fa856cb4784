-- Visits, failures and treatments per ZIP code, borough and month.
SELECT
    zip_code,
    borough,
    date_trunc('month', inspection_date)::DATE AS first_day,
    count(*) AS n,
    count(*) FILTER (bucket = 'failed') AS failed,
    count(*) FILTER (bucket = 'treated') AS treated
FROM {{bucketed_inspections}}
WHERE zip_code IS NOT NULL AND borough IS NOT NULL AND inspection_date IS NOT NULL
GROUP BY ALL

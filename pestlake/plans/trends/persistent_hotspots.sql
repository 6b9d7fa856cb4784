WITH hot AS (
    FROM {{monthly_zip_counts}}
    WINDOW city AS (PARTITION BY first_day)
    QUALIFY (treated + 2 * failed) * sum(n) OVER city > n * sum(treated + 2 * failed) OVER city
),
starts AS (
    SELECT *, first_day - INTERVAL 1 MONTH IS DISTINCT FROM lag(first_day) OVER place AS starts_run
    FROM hot
    WINDOW place AS (PARTITION BY zip_code, borough ORDER BY first_day)
),
runs AS (
    SELECT
        *,
        max(first_day) FILTER (starts_run) OVER (PARTITION BY zip_code, borough ORDER BY first_day)
            AS first_month
    FROM starts
)
SELECT
    zip_code,
    borough,
    first_month,
    max(first_day) AS last_month,
    count(*)::INT AS months,
    sum(n)::BIGINT AS total_inspections,
    sum(failed)::BIGINT AS failed,
    sum(treated)::BIGINT AS treated
FROM runs
GROUP BY ALL
HAVING count(*) >= 3

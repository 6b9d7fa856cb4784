WITH rolled AS (
    SELECT
        zip_code,
        borough,
        year(first_day)::INT AS year,
        month(first_day)::INT AS month,
        (count(*) OVER past_year)::INT AS active_months,
        (sum(n) OVER past_year)::BIGINT AS n,
        (sum(failed) OVER past_year)::BIGINT AS failed,
        (sum(treated) OVER past_year)::BIGINT AS treated
    FROM {{monthly_zip_counts}}
    WINDOW past_year AS (
        PARTITION BY zip_code, borough ORDER BY first_day RANGE INTERVAL 11 MONTHS PRECEDING
    )
)
SELECT
    * RENAME (n AS total_inspections),
    ((20000 * (treated + 2 * failed) + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2)
        AS infestation_score
FROM rolled

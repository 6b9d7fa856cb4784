WITH counts AS (
    SELECT
        landed_at::DATE AS landed_day,
        count(pos) AS n,
        count(DISTINCT source_file) AS files,
        count(*) FILTER (pos = -1) AS unreadable_files,
        count(pos) - count(error_type) AS accepted,
        count(error_type) AS errors
    FROM bronze_files LEFT JOIN {{validate_records}} USING (source_file)
    WHERE ends_with(source_file, '.json')
    GROUP BY ALL
)
SELECT
    * EXCLUDE (n),
    ((20000 * errors + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS error_rate,
    coalesce(error_rate, 0) > 5 OR unreadable_files > 0 AS alert
FROM counts

WITH counts AS (
    SELECT
        source_file,
        count(pos) AS n,
        count(pos) - count(error_type) AS accepted,
        count(error_type) AS errors,
        count(*) FILTER (error_type = 'ValidationError') AS validation_errors,
        count(*) FILTER (error_type = 'DBError') AS db_errors
    FROM bronze_files LEFT JOIN {{validate_records}} USING (source_file)
    WHERE ends_with(source_file, '.json')
    GROUP BY ALL
)
SELECT * EXCLUDE (n), ((20000 * errors + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS error_rate
FROM counts

WITH verdicts AS (
    SELECT
        date_trunc('month', landed_at)::DATE AS landed_month,
        source_file,
        error_type,
        failed_fields,
        count(*) OVER (PARTITION BY date_trunc('month', landed_at)) AS n
    FROM {{validate_records}} JOIN bronze_files USING (source_file)
)
SELECT
    landed_month,
    error_type,
    field,
    count(*) AS rejects,
    count(DISTINCT source_file) AS files,
    ((20000 * count(*) + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS reject_rate
FROM (SELECT *, unnest(string_split(failed_fields, ',')) AS field FROM verdicts)
GROUP BY landed_month, error_type, field, n

-- The three summaries in one table. Columns that a summary lacks are null.
SELECT
    gold_table, borough, year, month, zip_code, total_inspections, passed, pass_rate, failed,
    fail_rate, treated, treated_rate, monitoring, monitoring_rate, infestation_score,
    last_inspection_date
FROM (
    SELECT 'borough' AS gold_table, * FROM {{borough_summary}}
    UNION ALL BY NAME
    SELECT 'monthly' AS gold_table, * FROM {{monthly_trends}}
    UNION ALL BY NAME
    SELECT 'zip' AS gold_table, * FROM {{zip_hotspots}}
)

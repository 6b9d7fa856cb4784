-- Without the ids, whose values are open.
SELECT * RENAME (year AS inspection_year, month AS inspection_month)
FROM (
    SELECT *, TIMESTAMP '2025-01-20' AS refreshed_at FROM {{all_summaries}}
    UNION ALL
    SELECT *, TIMESTAMP '2026-01-08' FROM (
        WITH loaded AS {{load_silver}}
        FROM (WITH inspections AS (FROM loaded) FROM {{all_summaries}})
    )
)
WHERE gold_table <> 'monthly' OR year IS NOT NULL
QUALIFY refreshed_at
    = max(refreshed_at) OVER (PARTITION BY gold_table, borough, year, month, zip_code)

WITH by_borough AS {{borough_summary}},
by_month AS {{monthly_trends}},
by_zip AS {{zip_hotspots}},
checks (gold_table, column_name, failures, check_name) AS (
    SELECT 'borough', *, 'not_null'
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM by_borough) ON COLUMNS(*))
    UNION ALL
    SELECT 'monthly', *, 'not_null'
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM by_month) ON COLUMNS(*))
    UNION ALL
    SELECT 'zip', *, 'not_null'
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM by_zip) ON COLUMNS(*))
    UNION ALL
    SELECT 'borough', 'borough', count(borough), 'unique'
    FROM (SELECT borough FROM by_borough GROUP BY borough HAVING count(*) > 1)
    UNION ALL
    SELECT 'zip', 'borough', count(DISTINCT borough), 'accepted_values'
    FROM by_zip
    WHERE borough NOT IN ('Bronx', 'Brooklyn', 'Manhattan', 'Queens', 'Staten Island')
)
SELECT gold_table, column_name, check_name, failures, failures = 0 AS passed FROM checks

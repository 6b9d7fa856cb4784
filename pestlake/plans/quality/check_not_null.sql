WITH per_column AS (
    SELECT {
        'n': count(*),
        'failures': count(*) - count(COLUMNS(*)),
        'blanks': count(nullif(COLUMNS(*)::VARCHAR = '', false))
    }
    FROM inspections
)
SELECT
    name AS column_name,
    n AS total_rows,
    failures,
    ((20000 * failures + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS null_rate,
    blanks,
    failures = 0 AS passed
FROM (SELECT name, unnest(value) FROM (UNPIVOT per_column ON COLUMNS(*)))

-- The rows of `backlog` with their page, their position in it and the page's folder.
SELECT
    *,
    strftime(max(created_at) OVER (PARTITION BY feed, page), 'raw/year=%Y/month=%m/day=%d')
        AS folder
FROM (
    SELECT
        *,
        (row_number() OVER in_order - 1) // 1000 AS page,
        ((row_number() OVER in_order - 1) % 1000)::INT AS pos
    FROM backlog
    WINDOW in_order AS (PARTITION BY feed ORDER BY created_at, socrata_id)
)

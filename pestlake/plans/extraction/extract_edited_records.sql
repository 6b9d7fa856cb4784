SELECT
    socrata_id,
    feed,
    (row_number() OVER in_order - 1) // 1000 AS page,
    ((row_number() OVER in_order - 1) % 1000)::INT AS pos,
    created_at,
    updated_at,
    result,
    NOT ahead AS missed_by_creation
FROM {{records_with_cursor}}
WHERE updated_at > cursor_time OR updated_at = cursor_time AND socrata_id > cursor_id
WINDOW in_order AS (PARTITION BY feed ORDER BY updated_at, socrata_id)

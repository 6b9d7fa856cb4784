WITH backlog AS (FROM {{records_with_cursor}} WHERE created_at >= cursor_time - INTERVAL 168 HOURS)
SELECT socrata_id, feed, folder, page, pos, created_at, updated_at, NOT ahead AS reread
FROM {{paged_backlog}}

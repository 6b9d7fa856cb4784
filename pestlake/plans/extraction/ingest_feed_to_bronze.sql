WITH backlog AS (FROM {{records_with_cursor}} WHERE ahead)
SELECT socrata_id, feed, folder, page, pos, created_at, updated_at, zip_code, result, remarks
FROM {{paged_backlog}}

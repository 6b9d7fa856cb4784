WITH backlog AS (FROM {{records_with_cursor}} WHERE ahead)
SELECT
    socrata_id, feed, pos, created_at, updated_at, inspection_type, borough, zip_code,
    inspection_date, result, approved_date, latitude, longitude, nta, community_board, street,
    remarks
FROM {{paged_backlog}}
WHERE page = 0

SELECT
    socrata_id,
    feed,
    strftime(created_at, 'raw/year=%Y/month=%m/day=%d') AS folder,
    created_at, updated_at, zip_code, result, remarks
FROM {{records_with_cursor}}
WHERE ahead

-- The 13 fields of a record, with the key that takes precedence over the plain name.
FROM (
    VALUES
        ('socrata_id', ':id', 'text'),
        ('inspection_type', NULL, 'text'),
        ('borough', NULL, 'text'),
        ('zip_code', NULL, 'text'),
        ('inspection_date', NULL, 'time'),
        ('result', NULL, 'text'),
        ('approved_date', NULL, 'time'),
        ('latitude', NULL, 'number'),
        ('longitude', NULL, 'number'),
        ('nta', NULL, 'text'),
        ('community_board', NULL, 'text'),
        ('created_at', ':created_at', 'time'),
        ('updated_at', ':updated_at', 'time')
) AS schema (field, alias, family)

SELECT
    source_file,
    pos,
    max(as_time) FILTER (field = 'inspection_date') AS inspection_date,
    max(as_time) FILTER (field = 'approved_date') AS approved_date,
    max(as_time) FILTER (field = 'created_at') AS created_at,
    max(as_time) FILTER (field = 'updated_at') AS updated_at,
    string_agg(field, ',' ORDER BY field) FILTER (invalid AND present) AS invalid_fields
FROM {{record_fields}}
WHERE family = 'time'
GROUP BY ALL

SELECT
    source_file,
    pos,
    max(as_text) FILTER (field = 'socrata_id') AS socrata_id,
    max(as_text) FILTER (field = 'inspection_type') AS inspection_type,
    max(as_text) FILTER (field = 'borough') AS borough,
    max(as_text) FILTER (field = 'zip_code') AS zip_code,
    max(as_time) FILTER (field = 'inspection_date') AS inspection_date,
    max(as_text) FILTER (field = 'result') AS result,
    max(as_time) FILTER (field = 'approved_date') AS approved_date,
    max(as_number) FILTER (field = 'latitude') AS latitude,
    max(as_number) FILTER (field = 'longitude') AS longitude,
    max(as_text) FILTER (field = 'nta') AS nta,
    max(as_text) FILTER (field = 'community_board') AS community_board,
    max(as_time) FILTER (field = 'created_at') AS created_at,
    max(as_time) FILTER (field = 'updated_at') AS updated_at
FROM {{record_fields}}
GROUP BY source_file, pos
HAVING count(*) FILTER (invalid OR unstorable) = 0

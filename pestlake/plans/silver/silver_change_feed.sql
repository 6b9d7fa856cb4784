SELECT
    socrata_id,
    if(was.id IS NULL, 'insert', 'update') AS change,
    if(was.id IS NULL, NULL, concat_ws(
        ',',
        if(was.approved_date IS DISTINCT FROM merged.approved_date, 'approved_date', NULL),
        if(was.borough IS DISTINCT FROM merged.borough, 'borough', NULL),
        if(was.community_board IS DISTINCT FROM merged.community_board, 'community_board', NULL),
        if(was.created_at IS DISTINCT FROM merged.created_at, 'created_at', NULL),
        if(was.inspection_date IS DISTINCT FROM merged.inspection_date, 'inspection_date', NULL),
        if(was.inspection_type IS DISTINCT FROM merged.inspection_type, 'inspection_type', NULL),
        if(was.latitude IS DISTINCT FROM merged.latitude, 'latitude', NULL),
        if(was.longitude IS DISTINCT FROM merged.longitude, 'longitude', NULL),
        if(was.nta IS DISTINCT FROM merged.nta, 'nta', NULL),
        if(was.result IS DISTINCT FROM merged.result, 'result', NULL),
        if(was.zip_code IS DISTINCT FROM merged.zip_code, 'zip_code', NULL)
    )) AS changed_fields,
    was.result AS old_result,
    merged.result AS new_result,
    was.updated_at AS old_updated_at,
    merged.updated_at AS new_updated_at
FROM {{upsert_if_newer}} AS merged LEFT JOIN inspections AS was USING (socrata_id)
WHERE was.id IS NULL OR was.updated_at IS DISTINCT FROM merged.updated_at

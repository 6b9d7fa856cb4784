SELECT
    member.key AS json_key,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS records,
    count(DISTINCT source_file) AS files,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at,
    member.key IN (
        ':id', ':created_at', ':updated_at', 'socrata_id', 'inspection_type', 'borough', 'zip_code',
        'inspection_date', 'result', 'approved_date', 'latitude', 'longitude', 'nta',
        'community_board', 'created_at', 'updated_at'
    ) AS known
FROM {{read_json_batches}} JOIN bronze_files USING (source_file),
    json_each(if(kind = 'object', raw, '{}')) AS member
GROUP BY ALL

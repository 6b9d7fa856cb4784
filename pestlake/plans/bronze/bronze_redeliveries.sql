SELECT
    socrata_id,
    updated_at,
    count(*) AS deliveries,
    count(DISTINCT source_file) AS files,
    count(DISTINCT (
        inspection_type, borough, zip_code, inspection_date, result, approved_date, latitude,
        longitude, nta, community_board, created_at
    )) AS variants,
    first(source_file ORDER BY landed_at, source_file, pos) AS first_file,
    first(pos ORDER BY landed_at, source_file, pos) AS first_pos
FROM {{clean_records}} JOIN bronze_files USING (source_file)
GROUP BY ALL
HAVING count(*) > 1

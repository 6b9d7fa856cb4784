-- Silver after loading the landed files, with the file that supplied each row.
WITH arrivals AS (
    SELECT * EXCLUDE (id), 0 AS turn FROM inspections
    UNION ALL BY NAME
    SELECT records.*, row_number() OVER (ORDER BY landed_at, source_file, pos) AS turn
    FROM {{clean_records}} AS records JOIN bronze_files USING (source_file)
)
FROM {{winning_arrivals}}

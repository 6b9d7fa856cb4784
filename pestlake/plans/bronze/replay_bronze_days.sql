WITH arrivals AS (
    SELECT records.*, (landed_at, source_file, pos) AS turn
    FROM {{clean_records}} AS records JOIN bronze_files USING (source_file)
    WHERE batch_day BETWEEN DATE '2025-09-25' AND DATE '2025-12-05'
)
SELECT * EXCLUDE (source_file, pos), source_file, pos FROM {{winning_arrivals}}

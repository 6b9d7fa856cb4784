-- Without the message, whose wording is open.
SELECT source_file, pos, error_type AS _error_type, raw
FROM {{validate_records}} JOIN {{read_json_batches}} USING (source_file, pos)
WHERE error_type IS NOT NULL

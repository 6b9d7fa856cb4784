-- Each repaired reject is validated as a file of its own.
WITH rejects AS MATERIALIZED (
    SELECT *, source_file || '/' || pos || '.json' AS name FROM {{quarantine_rejects}}
),
members AS (
    SELECT name, key, type, value, replace(value ->> '$', chr(0), '') AS spelled
    FROM rejects, json_each(if(pos >= 0 AND starts_with(raw, '{'), raw, '{}'))
),
repaired AS (
    SELECT name, json_group_object(key, CASE
        WHEN type = 'VARCHAR' AND key = 'inspection_date'
            THEN to_json(regexp_replace(spelled, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\1-\2'))
        WHEN type = 'VARCHAR' OR type LIKE '%BIGINT' AND key IN ('zip_code', 'community_board')
            THEN to_json(spelled)
        ELSE value
    END) AS mended
    FROM members
    GROUP BY name
),
checked AS (
    WITH bronze_files AS (
        SELECT
            name AS source_file,
            if(pos < 0, '', '[' || coalesce(mended::VARCHAR, raw) || ']') AS body
        FROM rejects LEFT JOIN repaired USING (name)
    )
    SELECT
        source_file AS name,
        error_type IS NULL AS recovered,
        * EXCLUDE (source_file, pos, error_type)
    FROM {{validate_records}} LEFT JOIN {{clean_records}} USING (source_file, pos)
)
SELECT source_file, pos, checked.* EXCLUDE (name) FROM rejects JOIN checked USING (name)

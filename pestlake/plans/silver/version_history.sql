SELECT
    * EXCLUDE (turn, arrival_id, previous_updated_at, outcome),
    (row_number() OVER versions)::INT AS version_no,
    arrival_id,
    lead(updated_at) OVER versions AS valid_to,
    lead(socrata_id) OVER versions IS NULL AS is_current
FROM {{merge_steps}}
WHERE outcome IN ('inserted', 'replaced')
WINDOW versions AS (PARTITION BY socrata_id ORDER BY turn)

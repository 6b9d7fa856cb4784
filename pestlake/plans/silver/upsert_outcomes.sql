SELECT arrival_id, socrata_id, updated_at, previous_updated_at, outcome
FROM {{merge_steps}}
WHERE arrival_id IS NOT NULL

-- Every stored row and delivery, with the version that it meets and what the merge does with it.
WITH met AS (
    SELECT
        *,
        count(*) OVER earlier = 0 AS unknown,
        if(first_value(updated_at) OVER earlier IS NULL, NULL, max(updated_at) OVER earlier)
            AS previous_updated_at
    FROM {{stored_then_updates}}
    WINDOW earlier AS (
        PARTITION BY socrata_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    * EXCLUDE (unknown, received_at),
    CASE
        WHEN unknown THEN 'inserted'
        WHEN previous_updated_at IS NULL THEN 'frozen'
        WHEN updated_at IS NULL THEN 'unversioned'
        WHEN updated_at > previous_updated_at THEN 'replaced'
        WHEN updated_at = previous_updated_at THEN 'same_version'
        ELSE 'older'
    END AS outcome
FROM met

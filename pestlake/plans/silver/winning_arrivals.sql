-- What is left of each id after merging `arrivals` one at a time, in order of `turn`.
SELECT * EXCLUDE (turn, is_first)
FROM (SELECT *, turn = min(turn) OVER (PARTITION BY socrata_id) AS is_first FROM arrivals)
QUALIFY 1 = row_number() OVER (
    PARTITION BY socrata_id
    ORDER BY is_first AND updated_at IS NULL DESC, updated_at DESC NULLS LAST, turn
)

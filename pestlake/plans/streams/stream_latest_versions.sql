WITH arrivals AS (SELECT * EXCLUDE (received_at), arrival_id AS turn FROM inspection_updates)
FROM {{winning_arrivals}}

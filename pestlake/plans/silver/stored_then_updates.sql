-- The stored rows followed by the distinct deliveries, ordered by `turn`.
SELECT * EXCLUDE (id), [0, 0] AS turn FROM inspections
UNION ALL BY NAME
SELECT DISTINCT *, [1, arrival_id] AS turn FROM inspection_updates

SELECT DISTINCT * EXCLUDE (arrival_id, received_at) FROM inspection_updates

-- Without the ids, whose values are open for new rows.
WITH arrivals AS {{stored_then_updates}}
SELECT * EXCLUDE (arrival_id, received_at) FROM {{winning_arrivals}}

SELECT * FROM approach_loads ORDER BY loaded_at, batch_id, row_no LIMIT 1

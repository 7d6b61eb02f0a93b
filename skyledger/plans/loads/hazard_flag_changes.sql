SELECT batch_id, row_no, id, loaded_at, is_potentially_hazardous_asteroid AS now_hazardous,
       lag(loaded_at) OVER history AS previous_loaded_at
FROM approach_loads
WHERE id IS NOT NULL AND now_hazardous IS NOT NULL
WINDOW history AS (PARTITION BY id ORDER BY loaded_at, batch_id, row_no)
QUALIFY now_hazardous <> lag(now_hazardous) OVER history

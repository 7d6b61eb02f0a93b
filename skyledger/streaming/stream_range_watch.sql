SELECT id, searching_date, name, miss_distance_km, loaded_at
FROM approach_loads
WHERE id IS NOT NULL AND searching_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, searching_date ORDER BY loaded_at DESC, batch_id DESC, row_no DESC
) = 1 AND miss_distance_km >= 25000000 AND miss_distance_km < 50000000

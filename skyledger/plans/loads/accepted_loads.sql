-- The distinct rows of the batches that the table accepts, numbered in load order.
SELECT *, row_number() OVER (ORDER BY loaded_at, batch_id, row_no) AS arrival
FROM (SELECT DISTINCT * FROM approach_loads)
WHERE batch_id NOT IN (
    SELECT batch_id FROM approach_loads
    WHERE id IS NULL OR searching_date IS NULL OR length(name) > 256
)

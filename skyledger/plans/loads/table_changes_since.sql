-- uses: table_versions
WITH new_state AS (
    SELECT * FROM table_versions
    QUALIFY arrival = max(arrival) OVER (PARTITION BY id, searching_date)
),
old_state AS (
    SELECT id, searching_date, arrival AS old_arrival, contents AS old_contents,
           miss_distance_km AS old_miss_distance_km
    FROM table_versions
    WHERE arrival = 0 OR loaded_at < TIMESTAMP '2024-04-01 00:00:00'
    QUALIFY arrival = max(arrival) OVER (PARTITION BY id, searching_date)
)
SELECT id, name, is_potentially_hazardous_asteroid, estimated_diameter_min_km,
       estimated_diameter_max_km, relative_velocity_km_sec, miss_distance_km, searching_date,
       if(old_arrival IS NULL, 'insert', 'update') AS change_type, old_miss_distance_km
FROM new_state LEFT JOIN old_state USING (id, searching_date)
WHERE old_arrival IS NULL OR contents IS DISTINCT FROM old_contents

-- uses: table_versions
SELECT id, name, is_potentially_hazardous_asteroid, estimated_diameter_min_km,
       estimated_diameter_max_km, relative_velocity_km_sec, miss_distance_km, searching_date
FROM table_versions
WHERE arrival = 0 OR loaded_at < TIMESTAMP '2024-04-01 00:00:00'
QUALIFY arrival = max(arrival) OVER (PARTITION BY id, searching_date)

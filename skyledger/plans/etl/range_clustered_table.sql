SELECT id, name, is_potentially_hazardous_asteroid, estimated_diameter_min_km,
       estimated_diameter_max_km, relative_velocity_km_sec, miss_distance_km, searching_date
FROM asteroids

-- Every row that the table has held or been sent. Stored rows have arrival 0.
-- uses: accepted_loads
SELECT *, (name, is_potentially_hazardous_asteroid, estimated_diameter_min_km,
            estimated_diameter_max_km, relative_velocity_km_sec, miss_distance_km) AS contents
FROM (SELECT *, 0 AS arrival FROM asteroids UNION ALL BY NAME SELECT * FROM accepted_loads)

WITH checked AS (
    SELECT *, estimated_diameter_min_km AS small, estimated_diameter_max_km AS large,
           isfinite(small) AND isfinite(large) AND small > large AS swapped,
           relative_velocity_km_sec AS speed,
           NOT isnan(speed) AND speed > 100 AND speed <= 360000 AS per_hour
    FROM asteroids
)
SELECT id, name, is_potentially_hazardous_asteroid,
       if(swapped, large, small) AS estimated_diameter_min_km,
       if(swapped, small, large) AS estimated_diameter_max_km,
       speed / if(per_hour, 3600, 1) AS relative_velocity_km_sec,
       miss_distance_km, searching_date,
       concat_ws(',', if(swapped, 'swapped_diameters', NULL),
                 if(per_hour, 'velocity_per_hour', NULL)) AS repairs
FROM checked
WHERE swapped OR per_hour

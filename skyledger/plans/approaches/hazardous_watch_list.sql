WITH worst AS (
    SELECT id, name, searching_date,
           miss_distance_km / relative_velocity_km_sec / 3600 AS collision_hours
    FROM asteroids
    WHERE is_potentially_hazardous_asteroid AND isfinite(miss_distance_km)
      AND isfinite(relative_velocity_km_sec) AND relative_velocity_km_sec > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY collision_hours, searching_date) = 1
)
SELECT CAST(row_number() OVER (ORDER BY collision_hours, id) AS INTEGER) AS place, *
FROM worst
QUALIFY place <= 100

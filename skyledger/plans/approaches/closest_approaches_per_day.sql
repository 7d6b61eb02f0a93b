SELECT searching_date,
       CAST(row_number() OVER (PARTITION BY searching_date ORDER BY miss_distance_km, id)
            AS INTEGER) AS place,
       id, name, is_potentially_hazardous_asteroid, miss_distance_km
FROM asteroids
WHERE isfinite(miss_distance_km)
QUALIFY place <= 10

SELECT id, first(name ORDER BY searching_date DESC) FILTER (name IS NOT NULL) AS latest_name,
       count(*) AS approach_count,
       min(searching_date) AS first_date, max(searching_date) AS last_date,
       bool_or(is_potentially_hazardous_asteroid) AS ever_hazardous,
       max(estimated_diameter_max_km) FILTER (isfinite(estimated_diameter_max_km))
           AS max_diameter_km,
       min(miss_distance_km) FILTER (isfinite(miss_distance_km)) AS closest_km,
       first(searching_date ORDER BY miss_distance_km, searching_date)
           FILTER (isfinite(miss_distance_km)) AS closest_date
FROM asteroids
GROUP BY id

SELECT coalesce(day, month, year, 'all') AS period,
       count(*) AS row_count, count(DISTINCT id) AS object_count,
       count(*) FILTER (is_potentially_hazardous_asteroid) AS potentially_hazardous_count,
       first(name ORDER BY estimated_diameter_max_km DESC, searching_date DESC, id)
           FILTER (NOT isnan(estimated_diameter_max_km)) AS name_with_max_estimated_diam,
       min(nullif(miss_distance_km / nullif(relative_velocity_km_sec, 0), 'NaN')) / 3600
           AS min_collision_hours
FROM (
    SELECT *, strftime(searching_date, '%Y-%m-%d') AS day,
           strftime(searching_date, '%Y-%m') AS month, strftime(searching_date, '%Y') AS year
    FROM asteroids
)
GROUP BY ROLLUP (year, month, day)

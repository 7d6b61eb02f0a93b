SELECT searching_date + days_back AS run_date, count(*) AS row_count,
       count(*) FILTER (is_potentially_hazardous_asteroid) AS potentially_hazardous_count,
       first(name ORDER BY estimated_diameter_max_km DESC, searching_date DESC, id)
           FILTER (NOT isnan(estimated_diameter_max_km)) AS name_with_max_estimated_diam,
       min(nullif(miss_distance_km / nullif(relative_velocity_km_sec, 0), 'NaN')) / 3600
           AS min_collision_hours,
       count(*) FILTER (days_back > 0 AND miss_distance_km >= 25000000
                        AND miss_distance_km < 50000000) AS selected_count
FROM (SELECT *, unnest([0, 1, 2, 3]) AS days_back FROM asteroids)
GROUP BY run_date

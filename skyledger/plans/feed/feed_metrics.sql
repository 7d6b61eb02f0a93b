-- uses: feed_rows
SELECT count(*) FILTER (is_potentially_hazardous_asteroid) AS potentially_hazardous_count,
       first(name ORDER BY estimated_diameter_max_km DESC, arrival)
           FILTER (NOT isnan(estimated_diameter_max_km)) AS name_with_max_estimated_diam,
       min(nullif(miss_distance_km / nullif(relative_velocity_km_sec, 0), 'NaN')) / 3600
           AS min_collision_hours
FROM feed_rows

SELECT CAST(CAST(loaded_at AS DATE) - days_back AS TIMESTAMP) AS window_start,
       window_start + INTERVAL 4 DAY AS window_end, count(*) AS row_count,
       count(*) FILTER (is_potentially_hazardous_asteroid) AS potentially_hazardous_count,
       min(miss_distance_km) FILTER (isfinite(miss_distance_km)) AS closest_km
FROM (SELECT *, unnest([0, 1, 2, 3]) AS days_back FROM (SELECT DISTINCT * FROM approach_loads))
GROUP BY window_start

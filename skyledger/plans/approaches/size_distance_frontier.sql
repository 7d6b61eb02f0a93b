WITH usable AS (
    SELECT CAST(date_trunc('month', searching_date) AS DATE) AS month_start,
           id, searching_date, name, estimated_diameter_max_km, miss_distance_km
    FROM asteroids
    WHERE isfinite(estimated_diameter_max_km) AND isfinite(miss_distance_km)
)
SELECT * FROM usable a
WHERE NOT EXISTS (
    SELECT 1 FROM usable b
    WHERE b.month_start = a.month_start
      AND b.estimated_diameter_max_km >= a.estimated_diameter_max_km
      AND b.miss_distance_km <= a.miss_distance_km
      AND (b.estimated_diameter_max_km > a.estimated_diameter_max_km
           OR b.miss_distance_km < a.miss_distance_km)
)

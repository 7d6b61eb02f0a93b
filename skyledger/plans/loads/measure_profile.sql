SELECT CAST(loaded_at AS DATE) AS load_date, measure, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (NOT isfinite(value)) AS non_finite_count,
       count(*) FILTER (isfinite(value) AND value <= 0) AS non_positive_count,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value,
       avg(value) FILTER (isfinite(value)) AS mean_value
FROM approach_loads UNPIVOT INCLUDE NULLS (
    value FOR measure IN (estimated_diameter_min_km, estimated_diameter_max_km,
                          relative_velocity_km_sec, miss_distance_km)
)
GROUP BY 1, 2

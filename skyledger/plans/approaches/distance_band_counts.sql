WITH banded AS (
    SELECT *, CAST(date_trunc('month', searching_date) AS DATE) AS month_start,
           coalesce((SELECT max(km) FROM generate_series(0, 75000000, 5000000) AS bands(km)
                     WHERE km <= miss_distance_km AND isfinite(miss_distance_km)), -1)
               AS band_from_km
    FROM asteroids
)
SELECT month_start, band_from_km, count(*) AS row_count,
       count(*) FILTER (is_potentially_hazardous_asteroid) AS potentially_hazardous_count,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS month_share
FROM banded
GROUP BY month_start, band_from_km

WITH gaps AS (
    SELECT *, searching_date - lag(searching_date) OVER (PARTITION BY id ORDER BY searching_date)
                  AS gap
    FROM asteroids
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1) OVER (PARTITION BY id ORDER BY searching_date) AS pass
    FROM gaps
)
SELECT id, min(searching_date) AS first_date, max(searching_date) AS last_date,
       CAST(count(*) AS INTEGER) AS day_count,
       min(miss_distance_km) FILTER (isfinite(miss_distance_km)) AS closest_km,
       CAST(max(gap) FILTER (gap > 1) AS INTEGER) AS days_since_previous
FROM numbered
GROUP BY id, pass

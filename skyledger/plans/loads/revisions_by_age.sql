WITH compared AS (
    SELECT CAST(CAST(loaded_at AS DATE) - searching_date AS INTEGER) AS age_days,
           row_number() OVER history = 1 AS is_new,
           relative_velocity_km_sec IS DISTINCT FROM lag(relative_velocity_km_sec) OVER history
               OR miss_distance_km IS DISTINCT FROM lag(miss_distance_km) OVER history AS differs
    FROM (SELECT DISTINCT * FROM approach_loads)
    WHERE id IS NOT NULL AND searching_date IS NOT NULL
    WINDOW history AS (PARTITION BY id, searching_date ORDER BY loaded_at, batch_id, row_no)
),
ages AS (
    SELECT age_days, count(*) AS row_count, count(*) FILTER (is_new) AS new_count,
           count(*) FILTER (differs AND NOT is_new) AS revised_count
    FROM compared
    GROUP BY age_days
)
SELECT *, sum(new_count + revised_count) OVER (ORDER BY age_days)
          / sum(new_count + revised_count) OVER () AS caught_share
FROM ages

-- uses: feed_rows
WITH batch AS (
    SELECT feed_rows.*
    FROM feed_rows JOIN feed_responses USING (response_id)
    WHERE start_date = DATE '2024-04-23' AND end_date = DATE '2024-04-26'
),
upserted AS (
    SELECT *
    FROM (SELECT *, 0 AS arrival FROM asteroids UNION ALL BY NAME
          SELECT * FROM batch WHERE loadable)
    QUALIFY arrival = max(arrival) OVER (PARTITION BY id, searching_date)
)
SELECT 'metrics' AS kind, NULL AS name,
       count(*) FILTER (is_potentially_hazardous_asteroid) AS potentially_hazardous_count,
       first(batch.name ORDER BY estimated_diameter_max_km DESC, arrival)
           FILTER (NOT isnan(estimated_diameter_max_km)) AS name_with_max_estimated_diam,
       min(nullif(miss_distance_km / nullif(relative_velocity_km_sec, 0), 'NaN')) / 3600
           AS min_collision_hours
FROM batch
UNION ALL
SELECT 'selected', name, NULL, NULL, NULL
FROM upserted
WHERE searching_date >= DATE '2024-04-23' AND searching_date < DATE '2024-04-26'
  AND miss_distance_km >= 25000000 AND miss_distance_km < 50000000

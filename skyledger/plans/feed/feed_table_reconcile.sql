-- uses: feed_rows, feed_days
WITH sent AS (
    SELECT * FROM feed_rows QUALIFY arrival = max(arrival) OVER (PARTITION BY id, searching_date)
),
kept AS (SELECT * FROM asteroids SEMI JOIN feed_days USING (searching_date)),
compared AS (
    SELECT id, searching_date,
           CASE WHEN k.id IS NULL THEN 'feed_only'
                WHEN s.id IS NULL THEN 'table_only'
                ELSE 'differs' END AS status,
           concat_ws(',',
               if(s.name IS DISTINCT FROM k.name,
                  'name', NULL),
               if(s.is_potentially_hazardous_asteroid
                  IS DISTINCT FROM k.is_potentially_hazardous_asteroid,
                  'is_potentially_hazardous_asteroid', NULL),
               if(s.estimated_diameter_min_km IS DISTINCT FROM k.estimated_diameter_min_km,
                  'estimated_diameter_min_km', NULL),
               if(s.estimated_diameter_max_km IS DISTINCT FROM k.estimated_diameter_max_km,
                  'estimated_diameter_max_km', NULL),
               if(s.relative_velocity_km_sec IS DISTINCT FROM k.relative_velocity_km_sec,
                  'relative_velocity_km_sec', NULL),
               if(s.miss_distance_km IS DISTINCT FROM k.miss_distance_km,
                  'miss_distance_km', NULL)
           ) AS names
    FROM sent s FULL JOIN kept k USING (id, searching_date)
)
SELECT id, searching_date, status, if(status = 'differs', names, NULL) AS differing_columns
FROM compared
WHERE status <> 'differs' OR names <> ''

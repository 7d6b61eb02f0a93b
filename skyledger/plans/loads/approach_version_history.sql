-- uses: table_versions
WITH openings AS (
    SELECT *
    FROM table_versions
    WHERE arrival > 0
    QUALIFY contents IS DISTINCT FROM
            lag(contents) OVER (PARTITION BY id, searching_date ORDER BY arrival)
)
SELECT id, name, is_potentially_hazardous_asteroid, estimated_diameter_min_km,
       estimated_diameter_max_km, relative_velocity_km_sec, miss_distance_km, searching_date,
       CAST(row_number() OVER history AS INTEGER) AS version,
       loaded_at AS valid_from, lead(loaded_at) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY id, searching_date ORDER BY arrival)

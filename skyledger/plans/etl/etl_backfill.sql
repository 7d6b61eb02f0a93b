-- uses: feed_rows, document_faults
WITH runs AS (
    SELECT response_id, start_date, end_date,
           row_number() OVER (ORDER BY fetched_at, response_id) AS run,
           response_id NOT IN (SELECT document_id FROM document_faults WHERE kind = 'response')
               AS well_formed
    FROM feed_responses
),
versions AS (
    SELECT *, lead(run) OVER (PARTITION BY id, searching_date ORDER BY arrival) AS replaced_in
    FROM (
        SELECT id, searching_date, miss_distance_km, 0 AS run, 0 AS arrival FROM asteroids
        UNION ALL
        SELECT id, searching_date, miss_distance_km, run, arrival
        FROM feed_rows JOIN runs USING (response_id)
        WHERE loadable
    )
),
summaries AS (
    SELECT response_id, bool_and(loadable) AS loadable, count(*) AS row_count,
           count(*) FILTER (is_potentially_hazardous_asteroid) AS potentially_hazardous_count,
           first(name ORDER BY estimated_diameter_max_km DESC, arrival)
               FILTER (NOT isnan(estimated_diameter_max_km)) AS name_with_max_estimated_diam,
           min(nullif(miss_distance_km / nullif(relative_velocity_km_sec, 0), 'NaN')) / 3600
               AS min_collision_hours
    FROM feed_rows
    GROUP BY response_id
)
SELECT response_id,
       CASE WHEN NOT well_formed THEN 'rejected' WHEN NOT loadable THEN 'refused' ELSE 'loaded' END
           AS status,
       if(well_formed, coalesce(row_count, 0), NULL) AS row_count,
       if(well_formed, coalesce(potentially_hazardous_count, 0), NULL)
           AS potentially_hazardous_count,
       name_with_max_estimated_diam, min_collision_hours,
       if(well_formed, (
           SELECT count(*) FROM versions v
           WHERE v.run <= runs.run AND coalesce(v.replaced_in > runs.run, true)
             AND searching_date >= start_date AND searching_date < end_date
             AND miss_distance_km >= 25000000 AND miss_distance_km < 50000000
       ), NULL) AS selected_count
FROM runs LEFT JOIN summaries USING (response_id)

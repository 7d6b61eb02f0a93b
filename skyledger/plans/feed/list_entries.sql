-- Every entry of every date's list, with its approach columns and its first fault.
-- uses: date_keys
WITH written AS (
    SELECT kind, document_id, sent_at, date_pos, searching_date,
           unnest(json_extract(list, '$[*]')) AS entry,
           CAST(generate_subscripts(json_extract(list, '$[*]'), 1) - 1 AS INTEGER) AS object_pos
    FROM date_keys
    WHERE json_type(list) = 'ARRAY'
)
SELECT *,
       CASE WHEN (entry ->> 'id') SIMILAR TO '[+-]?\d+'
            THEN TRY_CAST(entry ->> 'id' AS BIGINT) END AS id,
       entry ->> 'name' AS name,
       TRY_CAST(entry ->> 'is_potentially_hazardous_asteroid' AS BOOLEAN)
           AS is_potentially_hazardous_asteroid,
       TRY_CAST(entry ->> '$.estimated_diameter.kilometers.estimated_diameter_min' AS DOUBLE)
           AS estimated_diameter_min_km,
       TRY_CAST(entry ->> '$.estimated_diameter.kilometers.estimated_diameter_max' AS DOUBLE)
           AS estimated_diameter_max_km,
       TRY_CAST(entry ->> '$.close_approach_data[0].relative_velocity.kilometers_per_second'
                AS DOUBLE) AS relative_velocity_km_sec,
       TRY_CAST(entry ->> '$.close_approach_data[0].miss_distance.kilometers' AS DOUBLE)
           AS miss_distance_km,
       CASE WHEN id IS NULL THEN 'bad_id'
            WHEN coalesce(json_array_length(entry, '$.close_approach_data'), 0) = 0
                THEN 'no_approach'
            WHEN estimated_diameter_min_km + estimated_diameter_max_km
                 + relative_velocity_km_sec + miss_distance_km IS NULL THEN 'bad_measure'
       END AS fault
FROM written

-- uses: feed_rows
SELECT response_id, date_pos, object_pos, CAST(n - 1 AS INTEGER) AS approach_pos,
       id, searching_date, approach ->> 'orbiting_body' AS orbiting_body,
       TRY_CAST(approach ->> '$.relative_velocity.kilometers_per_second' AS DOUBLE)
           AS relative_velocity_km_sec,
       TRY_CAST(approach ->> '$.miss_distance.kilometers' AS DOUBLE) AS miss_distance_km
FROM (
    SELECT *, unnest(approaches) AS approach, generate_subscripts(approaches, 1) AS n
    FROM (SELECT *, json_extract(entry, '$.close_approach_data[*]') AS approaches FROM feed_rows)
)
